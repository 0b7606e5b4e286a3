"""Deduplicate and count log lines that shippers may deliver more than once.

Rows with the same `file_id` and `line_no` are duplicates. The operators combine duplicates before
the shuffle, so even a line delivered a billion times causes no skew.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglathe.operators.joins import broadcast_or_salted_join
from loglathe.sources.folders import materialize

LINE_KEY = ["file_id", "line_no"]
LINES_PER_WORD = 64
LINES_PER_CHUNK = 1_000

# An aggregate function that can merge its own partial results, such as F.min, and its input column.
AggregateSpec = tuple[Callable[[Column], Column], Column]


def deduplicate_lines(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per line, with only the line key and the given columns."""
    return df.select(*LINE_KEY, *columns).distinct()


def group_distinct_lines(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and collect the distinct line keys of each group into a `lines` array.

    To limit array size, hot keys are split across several rows, each with its own `part`.
    A null `part` means the group was not split.
    """
    hashed = df.select(*LINE_KEY, *keys, F.hash(*keys).alias("_hash"))
    part_counts = hashed.groupBy("_hash").agg(
        F.ceil(F.count("*") / LINES_PER_CHUNK).alias("_n_parts")
    )
    hot_hashes = materialize(part_counts.filter("_n_parts > 1"), "common")
    return (
        broadcast_or_salted_join(hashed, hot_hashes, ["_hash"])
        .groupBy(*keys, F.pmod(F.xxhash64(*LINE_KEY), "_n_parts").alias("part"))
        .agg(F.collect_set(F.struct(*LINE_KEY)).alias("lines"))
    )


def line_word_index() -> Column:
    """Return the index of the 64-bit bitmap word that contains `line_no`."""
    return F.shiftright("line_no", 6)


def line_bit_mask() -> Column:
    """Return the bit mask for `line_no` within the word at `line_word_index`."""
    return F.expr("shiftleft(1L, cast(line_no & 63 AS int))")


def bitmap_to_line_numbers(word_index: Column, bitmap: Column) -> Column:
    """Decode the set bits of a bitmap word into an array of line numbers."""
    offsets = F.sequence(F.lit(0), F.lit(LINES_PER_WORD - 1))
    set_offsets = F.filter(offsets, lambda offset: F.bit_get(bitmap, offset) == 1)
    return F.transform(set_offsets, lambda offset: word_index * LINES_PER_WORD + offset)


def duplicate_candidate_bitmap() -> Column:
    """Aggregate the rows of a word into a bitmap that includes at least every duplicated line.

    If no line occurs more than twice, the result is exact: the lines with an even count.
    """
    seen_bits = F.bit_or(line_bit_mask())
    even_bits = seen_bits.bitwiseXOR(F.bit_xor(line_bit_mask()))
    return F.when(
        F.count("*") == F.bit_count(seen_bits) + F.bit_count(even_bits), even_bits
    ).otherwise(seen_bits)


def count_distinct_lines(
    df: DataFrame,
    keys: Sequence[str],
    subsets: Mapping[str, Column] | None = None,
    folds: Mapping[str, AggregateSpec] | None = None,
) -> DataFrame:
    """Count distinct lines per group, in total as `n` and for each named subset.

    Each line sets one bit in a 64-bit bitmap, so duplicates have no effect. Adjacent lines tend
    to be in the same group, so this shuffles up to 64 times fewer rows than a distinct.
    `folds` adds extra aggregates, whose input is not deduplicated.
    """
    conditions = {"n": F.lit(True), **(subsets or {})}
    folds = folds or {}
    bitmaps = df.groupBy(*keys, F.col("file_id").alias("_file"), line_word_index()).agg(
        *(
            F.bit_or(F.when(condition, line_bit_mask()).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in folds.items()),
    )
    return bitmaps.groupBy(*keys).agg(
        *(F.sum(F.bit_count(name)).alias(name) for name in conditions),
        *(agg_fn(F.col(name)).alias(name) for name, (agg_fn, _) in folds.items()),
    )
