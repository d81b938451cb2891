"""File utilities for any file system that Spark can access."""

import re
import uuid
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}
_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}

# Parquet folders with this suffix are uncompressed, so on-disk size reflects in-memory size.
UNCOMPRESSED_SUFFIX = ".plain"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves the same way on every node."""
    return _resolve_path(spark, path)[1].toString()


def arrow_uri(path: str) -> str:
    """Convert a `qualify_path` result to a pyarrow URI, for file operations inside tasks."""
    scheme, _, location = path.partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at the path."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_files(scan_df: DataFrame, path: str) -> list[str]:
    """Return the qualified path of every file under `path`, including hidden files a scan skips.

    Spark has already listed the input files of `scan_df`, so only folders and hidden entries are
    listed here, one level at a time.
    """
    jvm = scan_df.sparkSession._jvm
    string_utils = jvm.org.apache.commons.lang3.StringUtils
    hadoop = jvm.org.apache.hadoop
    filesystem, hadoop_path = _resolve_path(scan_df.sparkSession, path)

    def to_string_set(java_array) -> set[str]:
        # Transfer a single joined string; iterating the array would cost a Py4J call per element.
        joined = jvm.scala.Predef.genericWrapArray(java_array).mkString("\0")
        return set(joined.split("\0")) - {""}

    files = {
        re.sub(r"^(\w+):///", r"\1:/", unquote(uri))
        for uri in to_string_set(scan_df._jdf.inputFiles())
    }
    pending = (
        to_string_set(hadoop.fs.FileUtil.stat2Paths(filesystem.globStatus(hadoop_path)))
        - files
    )
    while pending:
        hadoop_paths = hadoop.util.StringUtils.stringToPath(
            string_utils.split("\0".join(pending), "\0")
        )
        entries = to_string_set(
            hadoop.fs.FileUtil.stat2Paths(filesystem.listStatus(hadoop_paths))
        )
        # Listing a file returns the file itself; listing a folder returns its children.
        files |= entries & pending
        pending = entries - files
    return sorted(files)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small folder, or an empty list if it doesn't exist."""
    filesystem, hadoop_path = _resolve_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file. Fails if it already exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small text file. Returns False, and changes nothing, if it exists.

    Like Spark's streaming metadata log, this relies on a rename that fails if the target exists.
    """
    filesystem, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    fs = spark._jvm.org.apache.hadoop.fs
    file_context = fs.FileContext.getFileContext(
        hadoop_path.toUri(), filesystem.getConf()
    )
    try:
        file_context.rename(
            temp_path,
            hadoop_path,
            spark.sparkContext._gateway.new_array(fs.Options.Rename, 0),
        )
    except Py4JJavaError:
        filesystem.delete(temp_path, False)
        if filesystem.exists(hadoop_path):
            return False
        raise
    return True


def read_small_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file, such as a config."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        raise FileNotFoundError(f"no file at {path}")
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_splittable(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Write a new Parquet folder with small row groups, so each file can be read in parallel."""
    options = _PARQUET_OPTIONS | (
        _UNCOMPRESSED_OPTIONS if path.endswith(UNCOMPRESSED_SUFFIX) else {}
    )
    rows.write.options(**options).parquet(path, partitionBy=partition_by)


class TemporaryFolder:
    """A new folder with a random name, deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "soilbreath"):
        self._filesystem, self._location = _resolve_path(
            spark, f"{parent}/{prefix}-{uuid.uuid4().hex}"
        )
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)
        self.path: str = self._location.toString()

    def remove(self) -> None:
        """Delete the folder and all its contents."""
        self._filesystem.cancelDeleteOnExit(self._location)
        self._filesystem.delete(self._location, True)
