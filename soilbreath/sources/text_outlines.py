"""Read the line count and the first, second and last lines of text files at known paths."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilbreath.scale.shipping import register_pickle_by_value
from soilbreath.sources.filesystem import arrow_uri, qualify_path

register_pickle_by_value(__name__)

_READ_CHUNK_BYTES = 1 << 20
_FILE_SUMMARY_TYPE = pa.struct(
    {
        "n_lines": pa.int64(),
        "first": pa.string(),
        "second": pa.string(),
        "last": pa.string(),
    }
)


def with_file_summaries(files: DataFrame, folder: str, path_col: str) -> DataFrame:
    """Add `outline`, a summary of the file at `path_col` under `folder`; null if missing or empty.

    The struct holds `n_lines` and the `first`, `second` and `last` lines. Tasks open the files
    directly, so the folder is never listed and the lines are never materialized.
    """
    spark = files.sparkSession
    uri = arrow_uri(qualify_path(spark, folder))

    def summarize_files(paths: pa.Array) -> pa.Array:
        filesystem, root = fs.FileSystem.from_uri(uri)
        return pa.array(
            [_summarize_file(filesystem, f"{root}/{p}") for p in paths.to_pylist()],
            _FILE_SUMMARY_TYPE,
        )

    summary_udf = F.arrow_udf(
        summarize_files, "n_lines BIGINT, first STRING, second STRING, last STRING"
    )
    partitioned_df = files.repartition(
        4 * spark.sparkContext.defaultParallelism, path_col
    )
    # Mark the UDF nondeterministic so a later filter on `outline` can't make Spark read files twice.
    return partitioned_df.withColumn(
        "outline", summary_udf.asNondeterministic()(path_col)
    )


def _summarize_file(filesystem: fs.FileSystem, path: str) -> tuple | None:
    n_lines, head, last_line = 0, [], None
    try:
        stream = filesystem.open_input_stream(path, compression=None)
    except FileNotFoundError:
        return None
    with stream:
        for lines in _iter_line_batches(stream):
            n_lines, head, last_line = (
                n_lines + len(lines),
                (head + lines[:2])[:2],
                lines[-1],
            )
    return (n_lines, *[*head, None][:2], last_line) if n_lines else None


def _iter_line_batches(stream: pa.NativeFile) -> Iterator[list[bytes]]:
    partial_line = b""
    while chunk := stream.read(_READ_CHUNK_BYTES):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        if lines:
            yield lines
    if partial_line:
        yield [partial_line]
