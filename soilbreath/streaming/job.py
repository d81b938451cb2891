"""Base class for streaming jobs: checkpointing, state and exactly-once batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from soilbreath.scale.scratch import materialize, scratch_scope
from soilbreath.session import temporary_settings, get_unset_defaults
from soilbreath.sources.archive import SCHEMAS
from soilbreath.sources.stored_table import StoredTable
from soilbreath.sources.text_reader import SMALL_FILE_DEFAULTS

# Duplicates can arrive at any time, so state is never evicted and must be stored on disk.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for progress reports costs an extra lookup for every new reading.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables, including `results`, in one folder.

    After a failure, Spark replays the last batch. Writes are idempotent: every commit is tagged
    with the batch label, so commits that already succeeded are skipped.
    """

    input_table = "readings"

    def __init__(self, spark: SparkSession, output_folder: str):
        self.spark = spark
        self.output_folder = output_folder
        self.results = self.table("results")

    def table(self, name: str) -> StoredTable:
        """Return the job's table with the given name."""
        return StoredTable(
            self.spark, f"{self.output_folder}/{name}", folds_itself=True
        )

    def read(self) -> DataFrame:
        """Read the current results."""
        return self.results.read()

    def watch(self, inbox: str, **options) -> DataFrame:
        """Return a stream of the `input_table` Parquet files under `inbox`, to pass to `start`.

        Options such as `maxBytesPerTrigger` control the batch size.
        """
        reader = self.spark.readStream.options(recursiveFileLookup=True, **options)
        return reader.schema(SCHEMAS[self.input_table]).parquet(inbox)

    def start(
        self, stream: DataFrame, state_partitions: int | None = None, **trigger_options
    ) -> StreamingQuery:
        """Start or resume the query. Without trigger options, it stops once it has caught up.

        `state_partitions` is fixed on the first start and can't be changed later. It defaults to
        the session's number of shuffle partitions.
        """
        settings = get_unset_defaults(self.spark, _STATE_DEFAULTS | SMALL_FILE_DEFAULTS)
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.output_folder}/progress")
            .trigger(**(trigger_options or {"availableNow": True}))
        )
        # A query copies the session settings when it starts.
        with temporary_settings(self.spark, settings):
            return writer.start()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run on the stream itself, using Spark-managed state."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Update the job's tables with one micro-batch."""

    def land(self, batch: DataFrame) -> DataFrame:
        """Materialize the batch once, then continue in the job's own AQE-enabled session."""
        return materialize(batch, self.spark)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(self.land(batch), f"batch{batch_id}")
