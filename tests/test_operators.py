"""Test skew-resistant operators against reference implementations, using deliberately tiny blocks."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loglathe.operators.deliveries import (
    LINES_PER_CHUNK,
    count_distinct_lines,
    deduplicate_lines,
    group_distinct_lines,
)
from loglathe.operators.graphs import find_connected_components, find_roots, pagerank
from loglathe.operators.joins import attach, salted_join, broadcast_if_small
from loglathe.operators.lookups import lookup_array_values
from loglathe.operators.ordering import (
    sort_and_checkpoint,
    top_distinct_per_group,
    with_global_row_number,
)
from loglathe.operators.quantiles import build_coarse_histogram, compute_exact_quantiles
from loglathe.operators.sequences import (
    forward_fill,
    with_lookback_columns,
    pair_consecutive_rows,
    exclusive_prefix_sum,
)
from loglathe.session import temporary_settings
from loglathe.sources.small import create_small_df
from tests.support import (
    assert_same_rows,
    dense_pagerank,
    get_executed_plan,
    collect_rows,
)


def preceding_rows_window():
    return (
        Window.partitionBy("key")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(3)
    rows = [
        (key, position, rng.choice([None, None, None, rng.randrange(-50, 50)]))
        for key, size in {"hot": 300, "rare": 9, "single": 1, None: 40}.items()
        for position in rng.sample(range(-200, 200), size)
    ]
    return create_small_df(spark, rows, "key string, at bigint, value bigint")


@pytest.mark.parametrize("block_width", [1, 7, 1000])
def test_forward_fill_matches_native_window(series, block_width):
    actual = forward_fill(
        series, ["key"], "at", {"before": F.col("value")}, block_width
    )
    expected = series.withColumn(
        "before", F.last("value", ignorenulls=True).over(preceding_rows_window())
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


@pytest.mark.parametrize("block_width", [1, 7, 1000])
def test_exclusive_prefix_sum_matches_native_window(series, block_width):
    actual = exclusive_prefix_sum(
        series, ["key"], "at", {"before": F.col("value")}, block_width
    )
    expected = series.withColumn(
        "before", F.sum("value").over(preceding_rows_window())
    ).fillna(0, "before")
    assert_same_rows(collect_rows(actual), collect_rows(expected))


@pytest.mark.parametrize("block_width", [1, 7, 1000])
def test_pair_consecutive_rows_matches_native_window(series, block_width):
    condition = F.col("value").eqNullSafe(F.col("previous.value"))
    actual = pair_consecutive_rows(
        series, ["key"], "at", ["value"], condition, block_width
    )
    previous = F.last(F.struct("at", "value")).over(preceding_rows_window())
    expected = (
        series.withColumn("previous", previous)
        .dropna(subset=["previous"])
        .filter(condition)
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


@pytest.mark.parametrize("reach", [1, 3, 50])
def test_lookback_columns_match_native_window(series, reach):
    def rolling_sum(window):
        return {"recent": F.sum("value").over(window.rangeBetween(-reach, 0))}

    expected = series.withColumns(rolling_sum(Window.partitionBy("key").orderBy("at")))
    assert_same_rows(
        collect_rows(with_lookback_columns(series, ["key"], "at", reach, rolling_sum)),
        collect_rows(expected),
    )


@pytest.mark.parametrize("spread", [0, 1, 100, 10**9])
def test_quantiles_are_exact(series, spread):
    df = series.selectExpr(
        "key", "1L AS file_id", "at AS line_no", f"value * {spread} AS value"
    )
    groups = defaultdict(list)
    for key, _, _, value in collect_rows(df.dropna(subset=["value"])):
        groups[key].append(value)
    percentiles = {"low": 1, "middle": 50, "high": 99, "top": 100}
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    duplicated_df = df.union(df.filter("value > 0"))
    histogram = build_coarse_histogram(duplicated_df, ["key"], "value")
    quantiles = compute_exact_quantiles(
        duplicated_df, histogram, ["key"], "value", percentiles
    )
    assert_same_rows(collect_rows(quantiles), expected)


def test_count_distinct_lines_counts_each_line_once(spark):
    line_nos = [-(2**63), -64, -1, 0, 1, 63, 64, 127, 2**63 - 1]
    rows = [("a", file_id, line_no) for file_id in (1, 2) for line_no in line_nos] * 3
    lines = create_small_df(spark, rows, "key string, file_id bigint, line_no bigint")
    counts = count_distinct_lines(
        lines, ["key"], {"low": F.col("line_no") < 0}, {"rows": (F.sum, F.lit(1))}
    )
    assert collect_rows(counts) == [("a", 18, 6, 54)]


def test_top_distinct_per_group_ignores_duplicates(spark):
    rows = [("a", 9)] * 500 + [("a", value) for value in range(9)] * 2 + [(None, 1)]
    df = create_small_df(spark, rows, "key string, value int").repartition(5)
    top_df = top_distinct_per_group(df, ["key"], [F.desc("value")], 3)
    assert_same_rows(
        collect_rows(top_df), [("a", 9, 1), ("a", 8, 2), ("a", 7, 3), (None, 1, 1)]
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sorted_df = sort_and_checkpoint(
            spark.range(5_000).select((5_000 - F.col("id")).alias("x")), "x"
        )
    assert sorted_df.rdd.getNumPartitions() == 8
    assert_same_rows(
        collect_rows(with_global_row_number(sorted_df, "seq")),
        [(x, x) for x in range(1, 5_001)],
    )


def test_attach_supports_aqe_skew_join(spark):
    key = F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 90_000, 1, 8).select(
        "id", key, F.sha1(F.hex("id")).alias("text")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with temporary_settings(spark, skew_join_conf):
        joined = attach(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(joined)
        assert joined.filter("key IS NULL AND count = 30000").count() == 30_000


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, how):
    key = F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id")).alias("key")
    df = spark.range(30_000).select("id", key)
    lookup = (
        df.filter("id < 29000").groupBy(F.col("key").cast("int").alias("key")).count()
    )
    no_aqe_or_broadcast_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, no_aqe_or_broadcast_conf):
        joined = salted_join(df, lookup, ["key"], how, rows_per_salt=100)
        rows_with_partition = collect_rows(
            joined.withColumn("task", F.spark_partition_id())
        )
    assert_same_rows(
        [row[:-1] for row in rows_with_partition],
        collect_rows(attach(df, lookup, ["key"], how)),
    )
    assert (
        max(Counter(row[-1] for row in rows_with_partition).values())
        < len(rows_with_partition) / 5
    )


def test_broadcast_if_small_respects_row_limit(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for n_rows, is_broadcast in [(10, True), (11, False)]:
            joined = spark.range(99).join(
                broadcast_if_small(spark.range(n_rows), 10), "id"
            )
            assert ("Broadcast" in get_executed_plan(joined)) == is_broadcast


@pytest.mark.parametrize(
    "min_uses, max_broadcast, is_joined",
    [(0, 1000, False), (0, 20, True), (10**6, 1000, True)],
)
def test_lookup_array_values_resolves_keys_with_or_without_broadcast(
    spark, min_uses, max_broadcast, is_joined
):
    rng = random.Random(6)
    key_arrays = [
        [int(rng.paretovariate(0.5)) for _ in range(i % 9)] for i in range(400)
    ]
    key_counts = Counter(key for keys in key_arrays for key in keys if key % 3)
    df = create_small_df(spark, enumerate(key_arrays), "id bigint, keys array<bigint>")
    lookup_rows = [(key, -key, n) for key, n in key_counts.items()]
    lookup = create_small_df(
        spark, lookup_rows, "key bigint, value bigint, uses bigint"
    )
    actual = lookup_array_values(
        df, F.col("keys"), lookup, "values", min_uses, max_broadcast
    )
    expected_values = [[-key if key % 3 else 0 for key in keys] for keys in key_arrays]
    assert sorted(collect_rows(actual)) == list(
        zip(range(400), key_arrays, expected_values)
    )
    assert ("Join" in get_executed_plan(actual)) == is_joined


def test_group_distinct_lines_deduplicates_and_splits_hot_keys_into_bounded_chunks(
    spark,
):
    line_no = F.col("id") % 30_000
    key = F.when(line_no < 10_000, "flood").when(
        line_no >= 15_000, (line_no % 7_000).cast("string")
    )
    lines = spark.range(70_000).select(
        (line_no % 3).alias("file_id"), line_no.alias("line_no"), key
    )
    lines = lines.toDF("file_id", "line_no", "key")
    grouped = group_distinct_lines(lines, ["key"])
    assert_same_rows(
        collect_rows(grouped.select(F.inline("lines"), "key")),
        collect_rows(deduplicate_lines(lines, "key")),
    )
    sizes = collect_rows(grouped.select("key", "part", F.size("lines")))
    assert max(size for *_, size in sizes) < 2 * LINES_PER_CHUNK
    assert sorted(int(key) for key, part, _ in sizes if part is None) == list(
        range(7_000)
    )


def brute_force_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(250, 350)),
        (999, 999),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    actual = find_connected_components(
        create_small_df(spark, edges * 2, "a int, b int")
    )
    assert_same_rows(collect_rows(actual), brute_force_components(edges))


def test_find_roots_handles_deep_chains_and_excludes_cycles_and_their_descendants(
    spark,
):
    chain = [(node, node - 1 if node else None) for node in range(300)]
    cycles = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -4)]
    nodes = create_small_df(
        spark, [*chain, *cycles, (1000, None)], "node int, parent int"
    )
    expected = [(node, 0, node) for node in range(300)] + [(1000, 1000, 0)]
    assert_same_rows(collect_rows(find_roots(nodes)), expected)


def test_pagerank_matches_dense_solution_on_deep_chain_with_cycles(spark):
    edges = list(zip("abccef", "baadcg", [3, 1, 1, 9, 2, 1]))
    edges += [(f"n{i}", f"n{i + 1}", 2) for i in range(150)] + [
        ("n150", "n140", 1),
        ("n9", "a", 1),
    ]
    edges_df = create_small_df(
        spark, edges, "source string, target string, weight bigint"
    )
    scores = dict(collect_rows(pagerank(edges_df, damping=0.85, tolerance=1e-6)))
    assert scores == pytest.approx(dense_pagerank(edges, 0.85), abs=1e-6)


def test_connected_components_retain_only_last_iteration_on_disk(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("links-*"))
    find_connected_components(
        create_small_df(spark, zip(range(9), range(1, 10)), "a int, b int")
    )
    assert len(set(checkpoint_dir.glob("links-*")) - before) == 1
