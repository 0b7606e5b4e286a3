"""Window functions over groups that are too large for one task.

A plain window sorts each group in a single task, and one file or host may hold a third of all
rows. These operators split each group into blocks by an integer `order_col`, apply the window
within each block, and pass each block only the state it needs from preceding blocks.
`order_col` must be unique within a group, so the block width bounds a block's row count.

`forward_fill` and `exclusive_prefix_sum` read their input twice. Pass a materialized DataFrame,
or one that ends in a `distinct`, whose shuffle Spark reuses.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loglathe.functions.clock import floor_div
from loglathe.sources.folders import materialize

BLOCK_WIDTH = 65_536


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    values: Mapping[str, Column],
    block_width: int = BLOCK_WIDTH,
) -> DataFrame:
    """For each of `values`, add its last non-null value from the preceding rows of the group."""
    blocked_df = df.withColumns(
        {"_block": floor_div(F.col(order_col), block_width), **values}
    )
    block_last_values = blocked_df.groupBy(*keys, "_block").agg(
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), F.col(order_col))).alias(
                name
            )
            for name in values
        )
    )
    return _prefix_scan(
        blocked_df,
        block_last_values,
        keys,
        order_col,
        lambda name: F.last(name, ignorenulls=True),
    )


def exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    values: Mapping[str, Column],
    block_width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Add the sum of each of `values` over the group's preceding rows, or 0 for the first row."""
    blocked_df = df.withColumns(
        {"_block": floor_div(F.col(order_col), block_width), **values}
    )
    block_sums = blocked_df.groupBy(*keys, "_block").agg(
        *(F.sum(name).alias(name) for name in values)
    )
    return _prefix_scan(blocked_df, block_sums, keys, order_col, F.sum).fillna(
        0, list(values)
    )


def pair_consecutive_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    pair_filter: Column | None = None,
    block_width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Add the preceding row's `order_col` and `columns` as `previous`, dropping each group's first row.

    Only pairs that pass `pair_filter` and the two boundary rows of each block are materialized.
    The boundary rows are then paired across blocks.
    """

    def lag_struct(window: WindowSpec) -> Column:
        return F.struct(
            *(F.lag(name).over(window).alias(name) for name in (order_col, *columns))
        )

    group_window = Window.partitionBy(*keys).orderBy(order_col)
    block_window = Window.partitionBy(
        *keys, floor_div(F.col(order_col), block_width)
    ).orderBy(order_col)
    is_first = F.col("previous")[order_col].isNull()
    should_keep = ~is_first if pair_filter is None else ~is_first & pair_filter
    is_boundary = is_first | F.col("_next").isNull()

    neighbour_cols = {
        "previous": lag_struct(block_window),
        "_next": F.lead(order_col).over(block_window),
    }
    block_pairs = materialize(
        df.withColumns(neighbour_cols).filter(should_keep | is_boundary), "neighbours"
    )
    cross_block_pairs = (
        block_pairs.filter(is_boundary)
        .withColumns({"_was_first": is_first, "previous": lag_struct(group_window)})
        .filter("_was_first")
        .drop("_was_first")
    )
    return block_pairs.union(cross_block_pairs).filter(should_keep).drop("_next")


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that look back at most `lookback` units of `order_col`.

    `build_columns` receives the ordered window and defines its own frames. Rows near the end of a
    block are replicated into the next block, which makes the shuffle about a sixteenth larger.
    """
    block_width = 16 * lookback
    source_block = floor_div(F.col(order_col), block_width)
    target_blocks = F.sequence(
        source_block, floor_div(F.col(order_col) + lookback, block_width)
    )
    window = Window.partitionBy(*keys, "_block").orderBy(order_col)
    return (
        df.withColumn("_block", F.explode(target_blocks))
        .withColumns(dict(build_columns(window)))
        .filter(F.col("_block") == source_block)
        .drop("_block")
    )


def _prefix_scan(
    blocked_df: DataFrame,
    block_summaries: DataFrame,
    keys: Sequence[str],
    order_col: str,
    agg_fn: Callable[[str], Column],
) -> DataFrame:
    """Run an exclusive scan over the block summaries, then use it to seed the scan of each block."""
    value_cols = [
        name for name in block_summaries.columns if name not in (*keys, "_block")
    ]

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: agg_fn(name).over(frame) for name in value_cols}

    block_prefixes = block_summaries.withColumns(
        aggregate_preceding(Window.partitionBy(*keys).orderBy("_block"))
    )
    seeds = block_prefixes.dropna("all", subset=value_cols)
    seed_first_window = Window.partitionBy(*keys, "_block").orderBy(
        F.col(order_col).asc_nulls_first()
    )
    return (
        blocked_df.unionByName(seeds, allowMissingColumns=True)
        .withColumns(aggregate_preceding(seed_first_window))
        .filter(F.col(order_col).isNotNull())
        .drop("_block")
    )
