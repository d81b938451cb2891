"""Read folders of text files into numbered lines, with a metadata row for every file."""

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from soilbreath.scale.salting import join_lookup
from soilbreath.scale.scratch import materialize, materialize_lookup
from soilbreath.session import temporary_settings, get_unset_defaults
from soilbreath.sources.filesystem import list_files
from soilbreath.sources.odd_files import read_odd_files

# Spark assumes a 4 MB file open cost and lists each folder in a separate task. With many small
# logs, this creates far too many tasks and splits so large that a big log isn't split at all.
SMALL_FILE_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "32k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

_WHOLE_FILE_BYTES = 4 << 20
# Spark fails on file names with a colon, and on files whose codec doesn't match their extension.
_UNSAFE_NAME_PATTERN = r"(?i):|\.(gz|gzip|bz2|zst|zstd|lz4|snappy|deflate)\z"
_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
_LINE_COLUMNS = ["named_id", "path_hash", "line_no", "line_text"]


class TextFiles(NamedTuple):
    """Text lines (`line_no`, `line_text`) and one metadata row per file, keyed by a common id.

    A file's `named_id` is the number in a name such as `1042.csv`, or otherwise a hash of its
    `file_path`. It is used as the file's id unless it collides with another file's
    (`shares_number`), in which case the hash is used. A file with no lines has a `read_error`.

    `line_no` is zero-based and preserves file order. It has gaps between the splits of a large
    file, so that no split depends on another split's line count.
    """

    lines: DataFrame
    files: DataFrame


def read_folder(spark: SparkSession, path: str, id_column: str) -> TextFiles:
    """Read a file, or all files under a folder regardless of name, decompressing as needed."""
    with temporary_settings(spark, get_unset_defaults(spark, SMALL_FILE_DEFAULTS)):
        scan = _scan_text(spark, path)
    return materialize_files(
        spark, _union_file_listing(scan, _build_file_listing(scan, path)), id_column
    )


def list_folder(spark: SparkSession, path: str) -> DataFrame:
    """List `file_path` and `file_name` for all files under a folder, even hidden or empty ones."""
    scan = spark.read.option("recursiveFileLookup", True).text(path)
    return _build_file_listing(scan, path).withColumn("file_name", _file_name())


def read_folder_stream(reader: DataStreamReader, path: str) -> DataFrame:
    """Return a file stream for `materialize_file_batch`, skipping empty and hidden files.

    The stream uses a single source because Spark collects each new file's status once per source.
    """
    files = _scan_files(reader, path)
    return _union_file_listing(
        _small_file_lines(files), files.select("file_path", "is_large")
    )


def materialize_file_batch(
    spark: SparkSession, batch: DataFrame, id_column: str
) -> TextFiles:
    """Like `materialize_files`, but also read the large files of a `read_folder_stream` batch."""
    scanned = _materialize_scan(spark, batch)
    if (
        large_files := scanned.filter("kind = 'listed' AND is_large")
        .select("file_path")
        .collect()
    ):
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.file_path) for file in large_files
        ]
        splits = _materialize_scan(
            spark, _large_file_lines(_with_metadata(spark.read.text(paths)))
        )
        scanned = scanned.unionByName(splits, allowMissingColumns=True)
    return _build_text_files(scanned, id_column)


def materialize_files(
    spark: SparkSession, scan: DataFrame, id_column: str
) -> TextFiles:
    """Materialize a scan, then read any listed files that produced no lines on the executors."""
    return _build_text_files(_materialize_scan(spark, scan), id_column)


def _materialize_scan(spark: SparkSession, scan: DataFrame) -> DataFrame:
    row_id = F.when(F.col("kind") == "split", F.monotonically_increasing_id())
    with temporary_settings(spark, get_unset_defaults(spark, SMALL_FILE_DEFAULTS)):
        return materialize(scan.withColumn("place", row_id), spark, partition_by="kind")


def _build_text_files(scanned: DataFrame, id_column: str) -> TextFiles:
    files = materialize_lookup(
        scanned.filter("kind <> 'later'")
        .groupBy("named_id", "file_path")
        .agg(
            F.every(F.col("kind") == "listed").alias("is_odd"),
            F.count("place").alias("n_split"),
        )
        .withColumn(
            "shares_number", F.count("*").over(Window.partitionBy("named_id")) > 1
        )
    )
    has_split_files, has_unread_files, has_duplicate_ids = files.agg(
        *map(F.max, ["n_split", "is_odd", "shares_number"])
    ).first()

    lines = scanned.filter("kind IN ('first', 'later')").select(_LINE_COLUMNS)
    if has_split_files:
        lines = lines.union(_number_split_lines(scanned.filter("kind = 'split'")))
    if has_unread_files:
        fallback_lines = materialize(_with_ids(read_odd_files(files.filter("is_odd"))))
        lines = lines.union(
            fallback_lines.filter("read_error IS NULL").select(_LINE_COLUMNS)
        )
        errors = fallback_lines.select("file_path", "read_error").dropna()
        files = materialize_lookup(files.join(errors, "file_path", "left"))
    else:
        files = files.withColumn("read_error", F.lit(None).cast("string"))

    def resolve_file_id(path_hash: Column) -> Column:
        return F.when(F.col("shares_number"), path_hash).otherwise(F.col("named_id"))

    if has_duplicate_ids:
        duplicates = (
            files.filter("shares_number").select("named_id", "shares_number").distinct()
        )
        path_hash = F.col("path_hash")
        lines = join_lookup(
            lines, duplicates, ["named_id"], path_hash - F.col("line_no"), "left"
        )
        lines = lines.select(
            resolve_file_id(path_hash).alias("named_id"), "line_no", "line_text"
        )
        lines = materialize(lines)
    file_columns = {id_column: resolve_file_id(_path_hash()), "file_name": _file_name()}
    return TextFiles(
        lines.select(F.col("named_id").alias(id_column), "line_no", "line_text"),
        files.drop("is_odd", "n_split").withColumns(file_columns),
    )


def _scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read small files whole, which yields line numbers directly, and large files in splits."""
    small = _small_file_lines(_scan_files(spark.read, path))
    large = _with_metadata(spark.read.text(path, recursiveFileLookup=True)).filter(
        "is_large"
    )
    return small.unionByName(_large_file_lines(large), allowMissingColumns=True)


def _scan_files(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Return one row per file. `binaryFile` opens files far more cheaply than `wholetext`."""
    files = (
        reader.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .load(path, recursiveFileLookup=True)
    )
    return _with_metadata(files)


def _small_file_lines(files: DataFrame) -> DataFrame:
    text = F.col("content").cast("string")
    normalized = F.when(
        text.contains("\r"), F.regexp_replace(text, "\r\n?", "\n")
    ).otherwise(text)
    n_lines = F.size("pieces") - (F.element_at("pieces", -1) == "").cast("int")
    is_first = F.col("pos") == 0
    without_bom = F.regexp_replace("col", "^\N{BYTE ORDER MARK}", "")
    return (
        _with_ids(files.filter("NOT is_risky AND NOT is_large"))
        .withColumn("pieces", F.split(normalized, "\n"))
        .select(
            "named_id",
            "path_hash",
            "file_path",
            F.posexplode(F.slice("pieces", 1, n_lines)),
        )
        .select(
            "named_id",
            "path_hash",
            # The path is often longer than the line, so store it only on the first line.
            F.when(is_first, F.col("file_path")).alias("file_path"),
            F.col("pos").cast("long").alias("line_no"),
            F.when(is_first, without_bom).otherwise(F.col("col")).alias("line_text"),
            F.when(is_first, "first").otherwise("later").alias("kind"),
        )
    )


def _large_file_lines(lines: DataFrame) -> DataFrame:
    split_columns = ["named_id", "path_hash", "file_path", "file_block_start"]
    return _with_ids(lines).selectExpr(
        *split_columns, "value AS line_text", "'split' AS kind"
    )


def _number_split_lines(lines: DataFrame) -> DataFrame:
    """Number each split's lines from its byte offset. A split can't have more lines than bytes."""
    split_key = ["file_path", "file_block_start"]
    min_ids = materialize_lookup(
        lines.groupBy(split_key).agg(F.min("place").alias("first_place"))
    )
    line_no = F.col("file_block_start") + F.col("place") - F.col("first_place")
    # The first split also reads a line that starts exactly at the second split's offset.
    line_no += F.signum("file_block_start").cast("long")
    numbered = lines.join(min_ids, split_key).withColumn("line_no", line_no)
    return materialize(numbered.select(_LINE_COLUMNS))


def _with_metadata(scan: DataFrame) -> DataFrame:
    decoded_path = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    )
    has_unsafe_name = F.col("_metadata.file_name").rlike(_UNSAFE_NAME_PATTERN)
    return scan.select(
        "*",
        F.regexp_replace(decoded_path, r"^(\w+):///", "$1:/").alias("file_path"),
        has_unsafe_name.alias("is_risky"),
        (~has_unsafe_name & (F.col("_metadata.file_size") > _WHOLE_FILE_BYTES)).alias(
            "is_large"
        ),
        "_metadata.file_block_start",
    )


def _build_file_listing(scan: DataFrame, path: str) -> DataFrame:
    paths = pa.array(list_files(scan, path), pa.string())
    return scan.sparkSession.createDataFrame(pa.table({"file_path": paths}))


def _union_file_listing(scan: DataFrame, paths: DataFrame) -> DataFrame:
    listing = _with_ids(paths).withColumn("kind", F.lit("listed"))
    return scan.unionByName(listing, allowMissingColumns=True)


def _with_ids(df: DataFrame) -> DataFrame:
    return df.withColumns({"named_id": _named_id(), "path_hash": _path_hash()})


def _file_name() -> Column:
    return F.substring_index("file_path", "/", -1)


def _path_hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("file_path"), 1)


def _named_id() -> Column:
    number = F.substring_index(_file_name(), ".", 1).try_cast("long")
    is_numbered = _file_name().rlike(r"^-?\d++(?:\.\D[^.]*+)*+\z")
    return F.coalesce(F.when(is_numbered, number), _path_hash())
