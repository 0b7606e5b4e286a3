"""Convert web pages to WARC 1.1 records, and read and write WARC files as DataFrames.

Each record is a `head, payload` row. `head` holds the raw bytes before the payload: the WARC
header and, for HTTP messages, the HTTP header. A revisit record is stored entirely in `head`.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loglathe.llm.batches import SLICE_BYTES
from loglathe.operators.columns import with_column_evaluated_once
from loglathe.operators.joins import broadcast_or_salted_join
from loglathe.sources.folders import glob_paths, materialize, rename

RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "WARC-Page-ID"
RECORDS_PER_FILE = 5_000
# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_MAX_MEMBER_BYTES = 2**24 - 1
_RECORD_SCHEMA = (
    "file string, position long, head binary, payload binary, damage string"
)


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 0, captured_at: datetime | None = None
) -> DataFrame:
    """Build a `head, payload` record per `page_id, url, html` row, dated `captured_at` or now.

    Payloads of at least `min_revisit_bytes` are deduplicated: the largest `page_id` gets the
    response record and the rest get revisit records. A null `html` becomes an empty payload, and a
    null `url` becomes `about:blank`. Whitespace and control characters in URLs are percent-encoded.
    A null `page_id` sorts first, duplicate rows produce identical records, and other columns are
    ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    df = with_column_evaluated_once(
        pages.select("page_id", "url", payload), "digest", F.sha2("payload", 256)
    )
    df = df.withColumn("name", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    by_digest = df.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    response_id = F.max(F.struct("page_id", "name"))["name"].alias("response")
    duplicates_df = (
        by_digest.agg(response_id, F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    df = broadcast_or_salted_join(
        df, materialize(duplicates_df, "responses"), ["digest"]
    )
    df = with_column_evaluated_once(df, "sha1", F.sha1("payload"))

    is_revisit = F.coalesce(F.col("response") != F.col("name"), F.lit(False))
    output_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_header = _header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.octet_length("payload"),
        },
    )
    warc_header = _header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id(F.col("name")),
            "WARC-Date": F.lit(date),
            "WARC-Target-URI": _escape_url(F.coalesce("url", F.lit("about:blank"))),
            PAGE_ID_FIELD: F.col("page_id"),
            "WARC-Payload-Digest": F.concat(
                F.lit("sha1:"), hex_to_base32(F.col("sha1"))
            ),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("response"))),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(http_header).cast("bigint")
            + F.octet_length(output_payload),
        },
    )
    return df.select(
        F.concat(warc_header, http_header).cast("binary").alias("head"),
        output_payload.alias("payload"),
    )


def write_warc(
    records: DataFrame, output_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write records to `.warc.gz` files in a new directory, compressing each record separately.

    Uses Spark's text writer so that failed or retried tasks leave no partial output. That writer
    always appends a line separator. A gzip member under 16 MB always ends with a zero byte, so
    the byte is stripped here and the writer adds it back as the separator.
    """

    def compress(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_compress_gzip_members(record.as_py())[:-1] for record in batch],
            pa.binary(),
        )

    record_bytes = F.concat(
        "head", F.coalesce("payload", F.lit(b"")), F.lit(RECORD_END)
    )
    members = F.arrow_udf(compress, "binary")(record_bytes).cast("string")
    writer = records.where(F.col("head").isNotNull()).select(members).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    for path in glob_paths(records.sparkSession, f"{output_dir}/part-*.txt"):
        rename(records.sparkSession, path, path.removesuffix(".txt") + ".warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into `file, position, head, payload, damage` rows.

    `position` is the zero-based record index within a file. A corrupt file ends with a row that
    has null `head` and `payload` and the error message in `damage`. Files may be up to 2 GB and
    are decompressed as a stream.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                for position, record in enumerate(_iter_records(content.as_py())):
                    rows.append({"file": file, "position": position, **record})
                    n_bytes += sum(map(len, record.values()))
                    if n_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(parse_files, schema)


def header_field(name: str) -> Column:
    """Extract a WARC header field from `head`, returning null if it is missing."""
    header = F.substring_index(F.col("head").cast("string"), "\r\n\r\n", 1)
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def hex_to_base32(sha1: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to base32 in 40-bit chunks."""
    chunks = (
        F.conv(F.substring(sha1, start, 10), 16, 32) for start in range(1, 40, 10)
    )
    digits = F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))
    return F.translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


def _header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header terminated by a blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _record_id(md5: Column) -> Column:
    """Format an MD5 digest as a name-based UUID URN."""
    return F.regexp_replace(
        md5, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_url(url: Column) -> Column:
    """Percent-encode spaces and control characters, which could break a header line."""
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def encode_character(character: Column) -> Column:
        escape = F.format_string("%%%02X", F.ascii(character))
        return F.when(character.rlike(unsafe_pattern), escape).otherwise(character)

    escaped = F.array_join(F.transform(F.split(url, ""), encode_character), "")
    return F.when(url.rlike(unsafe_pattern), escaped).otherwise(url)


def _compress_gzip_members(record: bytes) -> bytes:
    offsets = range(0, len(record), _MAX_MEMBER_BYTES)
    return b"".join(
        zlib.compress(record[offset : offset + _MAX_MEMBER_BYTES], wbits=31)
        for offset in offsets
    )


def _iter_records(content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while first_line := stream.readline():
            yield _read_record(first_line, stream)
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"damage": str(error)}


def _read_record(first_line: bytes, stream: BinaryIO) -> dict:
    if not first_line.startswith(b"WARC/"):
        raise ValueError("a record does not start with a WARC version")
    lines = [first_line]
    while lines[-1] not in (b"\r\n", b""):
        lines.append(stream.readline())
    header = b"".join(lines)
    length_match = re.search(rb"(?i)\ncontent-length:[ \t]*(\d{1,9})[ \t]*\r", header)
    if not length_match:
        raise ValueError("a record has no usable Content-Length")
    block = stream.read(int(length_match[1]))
    if stream.read(len(RECORD_END)) != RECORD_END:
        raise ValueError("a record does not end where its length says")

    payload_start = 0
    if re.search(rb"(?i)\nwarc-type:[ \t]*revisit", header):
        payload_start = len(block)
    elif re.search(rb"(?i)\ncontent-type:[ \t]*application/http", header):
        payload_start = len(block) - len(block.partition(b"\r\n\r\n")[2])
    return {"head": header + block[:payload_start], "payload": block[payload_start:]}
