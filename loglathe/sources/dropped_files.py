"""Read and write manually uploaded log files, which may be corrupt.

Spark's text reader either fails on a corrupt gzip file or silently returns partial data. This
reader decodes each file completely or not at all, and reports corrupt files.
"""

import gzip
import io
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from loglathe.sources.text import VISIBLE_FILES_GLOB

_DECODED_SCHEMA = pa.schema(
    {"path": pa.string(), "lines": pa.list_(pa.string()), "problem": pa.string()}
)
_CHUNK_SIZE = 4 * 1024 * 1024


def read_dropped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively decode the non-hidden files in a folder into `path, lines, problem` rows.

    A readable file produces one row per chunk of a few megabytes. An unreadable file produces
    a single row with the error in `problem` and no lines.
    """
    files_df = spark.read.load(
        folder,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=VISIBLE_FILES_GLOB,
    )
    # Cap the task count: Spark plans a task for every few dozen files, however small they are.
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    contents_df = files_df.select("path", "content").coalesce(n_tasks)
    return contents_df.mapInArrow(
        _decode_files, "path string, lines array<string>, problem string"
    )


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's `content` to `relative_path` under `folder`, which must be a full URI.

    Writes are idempotent: a retried task writes the same bytes to the same paths.
    """
    uri = quote(folder.replace("s3a://", "s3://"), safe=":/@")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for file in batch.to_pylist():
                path = f"{root}/{file['relative_path']}"
                file_system.create_dir(path.rpartition("/")[0])
                with file_system.open_output_stream(path, compression=None) as stream:
                    stream.write(file["content"])
            yield batch.select(["relative_path"])

    written_df = files_df.select("relative_path", "content").mapInArrow(
        write_partition, "relative_path string"
    )
    written_df.write.format("noop").mode("overwrite").save()


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for batch in batches:
        for file in batch.to_pylist():
            for lines, error in _decode_file(file["path"], file["content"]):
                buffer.append({"path": file["path"], "lines": lines, "problem": error})
                buffer_size += len(file["path"]) + len(lines) + sum(map(len, lines))
                if buffer_size >= _CHUNK_SIZE:
                    yield pa.RecordBatch.from_pylist(buffer, _DECODED_SCHEMA)
                    buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _DECODED_SCHEMA)


def _decode_file(path: str, content: bytes) -> Iterator[tuple[list[str], str | None]]:
    """Yield `(lines, error)` chunks for one file. Gzip data is fully validated first."""
    stream = io.BytesIO(content)
    if path.endswith(".gz"):
        stream = gzip.GzipFile(fileobj=stream)
        try:
            while stream.read(_CHUNK_SIZE):
                pass
        except EOFError:
            yield [], "gzip data is cut short"
            return
        except (OSError, zlib.error) as error:
            yield [], f"gzip data is invalid: {error}"
            return
        stream.rewind()
    reader = io.TextIOWrapper(stream, encoding="utf-8", errors="replace")
    lines = reader.readlines(_CHUNK_SIZE)
    if lines:
        lines[0] = lines[0].removeprefix("\N{BYTE ORDER MARK}")
    while any(lines):
        yield [line.removesuffix("\n") for line in lines], None
        lines = reader.readlines(_CHUNK_SIZE)
