"""An index of which files may contain a pattern instance, used for file skipping in searches.

Each file has a blocked Bloom filter, sized to its number of instances: an instance sets a few
bits in one 64-bit word. Every word is a row `file_id, n_words, word_no, bits`. A large file is
thus spread over many rows, and a lookup is an equi-join on one word per filter size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.patterns import DEFAULT_PATTERN
from loglathe.operators.entries import level_entries, explode_matches
from loglathe.operators.joins import broadcast_or_salted_join, broadcast_if_small
from loglathe.sources.folders import materialize, save, create_scratch_folder
from loglathe.sources.tables import read_log_lines, read_table

# Together these give a false positive rate of about 0.1%.
INSTANCES_PER_WORD = 3
BITS_PER_INSTANCE = 6
_FILTER_SIZES = [2**exponent for exponent in range(48)]


def build_file_index(lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Build each file's Bloom filter as one row per word, omitting words with no bits set."""
    matches = explode_matches(level_entries(lines), pattern)
    instances = materialize(
        matches.select("file_id", "instance").distinct(), "instances"
    )
    exponent = F.ceil(F.log2(F.ceil(F.count("*") / INSTANCES_PER_WORD)))
    sizes = instances.groupBy("file_id").agg(
        F.pow(F.lit(2), exponent).cast("bigint").alias("n_words")
    )
    return (
        broadcast_or_salted_join(
            instances, materialize(sizes, "filter-sizes"), ["file_id"]
        )
        .withColumns(_bloom_filter_position(F.col("instance")))
        .groupBy("file_id", "n_words", "word_no")
        .agg(F.bit_or("mask").alias("bits"))
    )


def find_candidate_files(
    index: DataFrame, patterns: DataFrame, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Return candidate `pattern_id, file_id` pairs for saved patterns that are a literal instance.

    The result has no false negatives, but may include a few false positives.
    """
    probes = (
        patterns.filter(F.col("regex").rlike(rf"\A(?:{pattern})\z"))
        .withColumn("n_words", F.explode(F.lit(_FILTER_SIZES)))
        .withColumns(_bloom_filter_position(F.col("regex")))
    )
    might_contain = F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask")
    joined = index.join(broadcast_if_small(probes), ["n_words", "word_no"])
    return joined.filter(might_contain).select("pattern_id", "file_id")


def run_instance_file_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the index, then find candidate files for each saved instance without a log rescan."""
    work_dir = work_dir or create_scratch_folder(spark, "file-index")
    index = save(build_file_index(read_log_lines(spark, data_dir)), f"{work_dir}/index")
    return find_candidate_files(index, read_table(spark, data_dir, "search_patterns"))


def _bloom_filter_position(instance: Column) -> dict[str, Column]:
    """Return the word index and bit mask of an instance in a filter of `n_words` words."""
    digest = F.xxhash64(instance, "n_words")
    one = F.lit(1).cast("bigint")
    mask = F.lit(0)
    for i in range(BITS_PER_INSTANCE):
        bit_index = F.shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_index))
    return {"word_no": F.pmod(F.xxhash64(instance), "n_words"), "mask": mask}
