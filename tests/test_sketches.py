"""Test sketch estimates, stratified sampling and the file index against exact results."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loglathe.plans.sketches.estimates import (
    run_approx_distinct_instances,
    run_approx_frequent_instances,
    run_approx_length_quantiles,
)
from loglathe.plans.sketches.file_index import run_instance_file_index
from loglathe.plans.sketches.sample import (
    stratified_sample_by_level,
    run_level_balanced_sample,
)
from loglathe.sources.tables import read_log_lines
from loglathe.statements import load_statement
from tests.support import (
    Line,
    assert_same_rows,
    create_duckdb_connection,
    entry,
    find_pattern_instances,
    collect_rows,
    read_table_rows,
    write_test_tables,
)


@pytest.fixture(scope="module")
def long_tail_dir(tmp_path_factory):
    """Write logs whose cardinality exceeds every sketch's capacity, with a third of the lines in one file."""
    rng = random.Random(11)

    def generate_instance():
        return "".join(
            rng.choice(chars) for _ in range(5) for chars in ("ABCXYZ", "56789", "fgmw")
        )

    frequent_instances = [generate_instance() for _ in range(60)]
    instances = [generate_instance() for _ in range(45_000)]
    instances += [
        text
        for rank, text in enumerate(frequent_instances)
        for _ in range(20 + 4 * rank)
    ]
    rng.shuffle(instances)
    lines = [
        Line(
            max(0, rng.randrange(-150, 300)),
            line_no,
            line=entry(text + "." * rng.randrange(200)),
        )
        for line_no, text in enumerate(instances)
    ]
    patterns = [
        (pattern_id, None, text)
        for pattern_id, text in enumerate([*frequent_instances[:20], *instances[:20]])
    ]
    return write_test_tables(
        tmp_path_factory.mktemp("tail"), log_lines=lines, search_patterns=patterns
    )


@pytest.fixture(scope="module", params=["fleet_dir", "awkward_dir", "long_tail_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def messages(data_dir):
    """Return (row, level, message, length) for each ingested line that has a log level."""
    rows_by_key = {
        row[:2]: Line(*row) for row in read_table_rows(data_dir, "log_lines")
    }
    parsed = (
        create_duckdb_connection(data_dir)
        .sql(load_statement("level_entries"))
        .to_arrow_table()
    )
    return [
        (rows_by_key[parsed_row[:2]], *parsed_row[2:])
        for parsed_row in collect_rows(parsed)
    ]


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, messages):
    exact = defaultdict(set)
    for row, _, message, _ in messages:
        for instance in find_pattern_instances(message):
            exact[row.service, row.log_date].add(instance)
            exact[row.service, None].add(instance)
    estimates = collect_rows(run_approx_distinct_instances(spark, data_dir))
    assert_same_rows([row[:2] for row in estimates], exact)
    for service, day, estimate in estimates:
        assert estimate == pytest.approx(len(exact[service, day]), rel=0.05, abs=2)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir, messages):
    lengths = defaultdict(list)
    for _, level, message, length in messages:
        if find_pattern_instances(message):
            lengths[level].append(length)
    quantiles = collect_rows(run_approx_length_quantiles(spark, data_dir))
    expected_keys = [(level, pct) for level in lengths for pct in (50, 90, 95, 99)]
    assert_same_rows([row[:2] for row in quantiles], expected_keys)
    for level, pct, n, value in quantiles:
        assert n == len(lengths[level]) and value in lengths[level]
        assert sum(length < value for length in lengths[level]) <= n * (pct + 0.5) / 100
        assert (
            sum(length <= value for length in lengths[level]) >= n * (pct - 0.5) / 100
        )


def test_approx_frequent_instances_include_heavy_hitters_and_exclude_rare_items(
    spark, data_dir, messages
):
    occurrences = [
        (level, text)
        for _, level, message, _ in messages
        for text in find_pattern_instances(message)
    ]
    exact = Counter(occurrences)
    totals = Counter(level for level, _ in occurrences)
    estimates = collect_rows(run_approx_frequent_instances(spark, data_dir))
    heavy_hitters = {key for key, n in exact.items() if n >= 0.002 * totals[key[0]]}
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in estimates}
    for level, instance, estimate, total in estimates:
        assert total == totals[level] and exact[level, instance] >= 0.001 * total
        assert abs(estimate - exact[level, instance]) <= 0.001 * total


def test_sample_has_expected_size_weight_and_match_rate(spark, data_dir, messages):
    strata = defaultdict(dict)
    sampled_match_flags = defaultdict(list)
    for row, level, message, _ in messages:
        strata[row.service, level][row.file_id, row.line_no, row.line] = bool(
            find_pattern_instances(message)
        )
    sample = collect_rows(run_level_balanced_sample(spark, data_dir))
    assert len(set(sample)) == len(sample)
    for file_id, line_no, service, level, line, weight in sample:
        stratum = strata[service, level]
        sampled_match_flags[service, level].append(stratum[file_id, line_no, line])
        assert weight == len(stratum) / min(100, len(stratum))
    for key, stratum in strata.items():
        assert len(sampled_match_flags[key]) == min(100, len(stratum))
        assert (
            abs(
                sum(sampled_match_flags[key]) / len(sampled_match_flags[key])
                - sum(stratum.values()) / len(stratum)
            )
            <= 0.25
        )


def test_sample_depends_on_the_seed_but_not_on_row_order(spark, awkward_dir):
    lines = read_log_lines(spark, awkward_dir)
    sample = set(collect_rows(stratified_sample_by_level(lines)))
    assert (
        set(
            collect_rows(
                stratified_sample_by_level(lines.repartition(7, F.hash("line")))
            )
        )
        == sample
    )
    assert set(collect_rows(stratified_sample_by_level(lines, seed=1))) != sample


def test_file_index_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, messages
):
    instance_file_pairs = {
        (instance, row.file_id)
        for row, _, text, _ in messages
        for instance in find_pattern_instances(text)
    }
    file_ids = {row[0] for row in read_table_rows(data_dir, "log_lines")}
    ground_truth = {
        (pattern_id, file_id): (regex, file_id) in instance_file_pairs
        for pattern_id, _, regex in read_table_rows(data_dir, "search_patterns")
        if find_pattern_instances(regex or "") == [regex]
        for file_id in file_ids
    }
    matches = {pair for pair, is_match in ground_truth.items() if is_match}
    candidates = collect_rows(run_instance_file_index(spark, data_dir))
    assert matches and matches <= set(candidates) <= set(ground_truth)
    assert (
        len(set(candidates))
        == len(candidates)
        <= len(matches) + 0.02 * (len(ground_truth) - len(matches))
    )
