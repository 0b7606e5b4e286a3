"""A content-addressed archive of WARC records.

The archive consists of two Parquet tables. `payloads` stores each distinct payload once, keyed by
its SHA-256 digest. `headers` stores each record's raw header and the address of its payload.
Joining them reconstructs the original records byte for byte.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.llm.warc import PAGE_ID_FIELD, header_field
from loglathe.operators.joins import MAX_BROADCAST_ROWS, salted_join
from loglathe.sources.folders import passing_table

HEADERS_SCHEMA = (
    "file string, position long, head binary, damage string, address binary"
)
PAYLOADS_SCHEMA = "address binary, payload binary"


def write_archive(records: DataFrame, folder: str) -> None:
    """Write the output of `read_warc` to a new folder, including rows that mark corrupt data.

    Payloads with the same digest are compared byte by byte before they are deduplicated.
    """
    spark = records.sparkSession
    hashed_records = records.withColumn(
        "address", F.when(~_is_revisit(), _payload_digest())
    )
    headers = hashed_records.select("file", "position", "head", "damage", "address")
    headers.write.parquet(f"{folder}/headers", compression="zstd")

    ref_counts = (
        _read_headers(spark, folder)
        .filter(F.col("address").isNotNull())
        .groupBy("address")
        .count()
    )
    payloads = hashed_records.select("address", "payload").filter(~_is_revisit())
    with passing_table(
        ref_counts.filter(F.col("count") > 1).drop("count"), "repeated"
    ) as duplicate_addresses:
        _deduplicate_payloads(payloads, duplicate_addresses).write.parquet(
            f"{folder}/payloads", compression="zstd"
        )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `read_warc` records, plus `page_id, url, record_type, refers_to, content`.

    `content` is the full payload. For a revisit, it is the payload of the referenced record, and
    `refers_to` is that record's page id. Both are null if that record is not in the archive.
    A payload that is missing or does not match its address raises an error.
    """
    headers = _read_headers(spark, folder).withColumns(
        {
            "page_id": header_field(PAGE_ID_FIELD).try_cast("bigint"),
            "url": header_field("WARC-Target-URI"),
            "record_type": header_field("WARC-Type"),
        }
    )
    originals = headers.filter(F.col("address").isNotNull())
    targets = originals.groupBy(header_field("WARC-Record-ID").alias("target_id")).agg(
        F.max(F.struct("page_id", "address")).alias("target")
    )
    unresolved = headers.filter(F.col("address").isNull())
    revisits = salted_join(
        unresolved.withColumn("target_id", header_field("WARC-Refers-To")),
        targets.filter(F.col("target_id").isNotNull()),
        ["target_id"],
    ).withColumns(
        {"address": F.col("target.address"), "refers_to": F.col("target.page_id")}
    )
    resolved = originals.unionByName(
        revisits.drop("target_id", "target"), allowMissingColumns=True
    )

    payloads = spark.read.schema(PAYLOADS_SCHEMA).parquet(f"{folder}/payloads")
    error_message = F.concat(
        F.lit("the archive has lost or damaged payload "), F.hex("address")
    )
    digest_matches = _payload_digest().eqNullSafe(F.col("address"))
    content = F.when(digest_matches, F.col("payload")).otherwise(
        F.raise_error(error_message)
    )
    joined = salted_join(resolved, payloads, ["address"]).withColumn("content", content)
    payload = (
        F.when(_is_revisit(), F.lit(b"")).otherwise(F.col("content")).alias("payload")
    )
    record_cols = ["file", "position", "head", payload, "damage"]
    return joined.select(
        *record_cols, "page_id", "url", "record_type", "refers_to", "content"
    )


def _read_headers(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(HEADERS_SCHEMA).parquet(f"{folder}/headers")


def _payload_digest() -> Column:
    return F.unhex(F.sha2("payload", 256))


def _is_revisit() -> Column:
    """Return whether the record is a revisit, or null if the row has no record header."""
    record_type = F.lower(F.trim(header_field("WARC-Type")))
    return F.when(F.col("head").isNotNull(), record_type.eqNullSafe("revisit"))


def _deduplicate_payloads(
    payloads: DataFrame, duplicate_addresses: DataFrame
) -> DataFrame:
    """Deduplicate payloads, shuffling only the duplicates if their addresses can be broadcast."""

    def verify_and_deduplicate(df: DataFrame) -> DataFrame:
        collision_error = F.raise_error("different payloads have the same digest")
        are_equal = F.min("payload") == F.max("payload")
        payload = F.when(are_equal, F.min("payload")).otherwise(collision_error)
        return df.groupBy("address").agg(payload.alias("payload"))

    if duplicate_addresses.count() > MAX_BROADCAST_ROWS:
        return verify_and_deduplicate(payloads)
    unique = payloads.join(F.broadcast(duplicate_addresses), "address", "left_anti")
    return unique.union(
        verify_and_deduplicate(
            payloads.join(F.broadcast(duplicate_addresses), "address", "left_semi")
        )
    )
