"""Hadoop file system utilities for scratch storage, file listings and marker files."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder. A cluster must name one,
    because what lies on one machine is lost with that machine.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = "file://" + tempfile.mkdtemp(prefix="loglathe-")
        fs, path = _resolve_hadoop_path(spark, folder)
        fs.deleteOnExit(path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique subfolder of the shared folder that is deleted on application exit."""
    fs, path = _resolve_hadoop_path(
        spark, f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return fs.makeQualified(path).toString()


class OwnedFolders:
    """Tracks the folders a job created in this run and restricts deletion to those folders."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: set[str] = set()

    def __contains__(self, folder: str) -> bool:
        return folder in self._folders

    def add(self, folder: str) -> str:
        """Register a newly created folder and return its path."""
        self._folders.add(folder)
        return folder

    def remove(self, folder: str) -> None:
        """Delete a registered folder. Raise KeyError without deleting if it is not registered."""
        self._folders.remove(folder)
        fs, path = _resolve_hadoop_path(self._spark, folder)
        fs.delete(path, True)


@contextmanager
def passing_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch folder that is deleted when the `with` block exits."""
    owned_folders = OwnedFolders(spark)
    folder = owned_folders.add(create_scratch_folder(spark, label))
    try:
        yield folder
    finally:
        owned_folders.remove(folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame backed by it.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so the table is broadcast only if it is small.
    """
    return save(rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows")


@contextmanager
def passing_table(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the `with` block exits."""
    with passing_folder(rows.sparkSession, label) as folder:
        yield save(rows, f"{folder}/rows")


class RollingCheckpoint:
    """A checkpoint table for iterative jobs that retains only the latest version."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label = spark, label
        self._made = OwnedFolders(spark)
        self._folder: str | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows`, then delete the previous checkpoint, which `rows` may depend on."""
        folder = self._made.add(create_scratch_folder(self._spark, self._label))
        checkpoint_df = save(rows, f"{folder}/rows")
        self.remove()
        self._folder = folder
        return checkpoint_df

    def remove(self) -> None:
        """Delete the current checkpoint, if any."""
        if self._folder:
            self._made.remove(self._folder)
            self._folder = None


def save(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and return a DataFrame backed by it."""
    require_replaceable(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or `[]` if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def glob_paths(spark: SparkSession, wildcard: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, wildcard)
    return sorted(status.getPath().toString() for status in fs.globStatus(path))


def list_file_metadata(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list `path, length, modified_ms` for non-hidden files without opening them."""
    files_df = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    modified_ms = F.unix_millis("modificationTime").alias("modified_ms")
    return files_df.select(
        F.col("_metadata.file_path").alias("path"), "length", modified_ms
    )


def compute_content_version(spark: SparkSession, location: str) -> str:
    """Return a fingerprint that changes when files in `location` are added, removed or modified."""
    (digest,) = (
        list_file_metadata(spark, location).agg(F.bit_xor(F.xxhash64("*"))).first()
    )
    return f"{location}@{digest}"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file or folder within the same file system."""
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.rename(path, _resolve_hadoop_path(spark, new_location)[1]):
        raise OSError(f"could not rename {location} to {new_location}")


def set_marker(spark: SparkSession, location: str) -> None:
    """Create a marker file. It is empty, so it can never be partially written."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.create(path).close()


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file. The write is not atomic, so follow it with a commit marker."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.create(path)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def require_disjoint_folders(spark: SparkSession, *folders: str) -> None:
    """Raise ValueError if any two folders are identical or nested."""
    resolved = [_resolve_hadoop_path(spark, folder) for folder in folders]
    qualified_paths = [
        fs.makeQualified(path).toString().rstrip("/") + "/" for fs, path in resolved
    ]
    for inner, outer in permutations(qualified_paths, 2):
        if inner.startswith(outer):
            raise ValueError(f"{inner} and {outer} must be separate folders")


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise ValueError if a folder contains anything other than Spark output.

    Results overwrite their output folder, so this guards against data loss from a mistyped path.
    """
    unexpected = [
        name for name in list_folder(spark, folder) if not _is_spark_output(name)
    ]
    if unexpected:
        raise ValueError(
            f"will not replace {folder}: it holds {unexpected[0]!r}, which is no result"
        )


def _is_spark_output(name: str) -> bool:
    stripped_name = name.removeprefix(".")
    return stripped_name.startswith(("part-", "_", "spark-staging-")) or "=" in name


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
