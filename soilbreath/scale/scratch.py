"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from soilbreath.session import shared_default
from soilbreath.sources.filesystem import (
    UNCOMPRESSED_SUFFIX,
    TemporaryFolder,
    write_splittable,
)

# Without a concurrent writer for each output partition, a task sorts all its rows before writing.
_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters", "16"

_application_folders: dict[str, TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only local mode may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path, valid until the enclosing `scratch_scope` or the application ends."""
    folder = _scope_folder.get()
    if folder is None:
        app_id = spark.sparkContext.applicationId
        if app_id not in _application_folders:
            _application_folders[app_id] = TemporaryFolder(spark, shared_folder(spark))
        folder = _application_folders[app_id]
    return f"{folder.path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this context on exit, to limit storage use in long jobs."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame,
    session: SparkSession | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write `rows` to Parquet eagerly and read back a copy that survives executor loss.

    Unlike a checkpoint, the copy gives the optimizer size statistics and allows column pruning.
    Filters on the `partition_by` column use partition pruning. The copy is read in `session`,
    which defaults to the session of `rows`.
    """
    spark = session or rows.sparkSession
    return _write_and_reload(rows, spark, scratch_path(spark), partition_by)


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a broadcast candidate uncompressed, so that its size estimate is accurate.

    Settings and layouts repeat across runs. Compressed, such a table could appear a hundred times
    smaller than it is in memory, and would have to be measured before broadcasting.
    """
    return _write_and_reload(
        rows,
        rows.sparkSession,
        scratch_path(rows.sparkSession) + UNCOMPRESSED_SUFFIX,
        None,
    )


def _write_and_reload(
    rows: DataFrame, spark: SparkSession, path: str, partition_by: str | None
) -> DataFrame:
    with (
        shared_default(rows.sparkSession, *_CONCURRENT_WRITERS_CONF)
        if partition_by
        else nullcontext()
    ):
        write_splittable(rows, path, partition_by)
    return spark.read.schema(rows.schema).parquet(path)
