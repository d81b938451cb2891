"""Resumable, batched backfill of a large log archive."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilbreath.operators.reports import REPORTED_COLUMNS
from soilbreath.plans import LogPlan
from soilbreath.scale.salting import join_lookup
from soilbreath.scale.scratch import materialize, scratch_scope
from soilbreath.sources.stored_table import StoredTable

LEDGER_SCHEMA = "run_id BIGINT, status STRING, error STRING, n_rows BIGINT, n_corrected BIGINT, attempt INT"


@dataclass(frozen=True)
class Batch:
    """Complete logs that are committed together, and the job attempt that planned them."""

    lines: DataFrame
    attempt: int


class Backfill:
    """Writes each log's metrics to `results` and records completed logs in `ledger`.

    The ledger is the source of truth for progress. A batch's results are written first and
    overwrite any existing rows for its logs. The write is idempotent, so a failure before the
    ledger commit only causes the batch to be reprocessed.
    """

    def __init__(
        self,
        lines: DataFrame,
        runs: DataFrame,
        gas_headers: DataFrame,
        gas_masses: DataFrame,
        output_folder: str,
    ):
        self._spark = lines.sparkSession
        self._lines, self._runs = lines, runs
        self._gas_headers = gas_headers
        self._gas_masses = gas_masses
        self.results = StoredTable(self._spark, f"{output_folder}/results")
        self.ledger = StoredTable(self._spark, f"{output_folder}/ledger")

    def run(self, n_batches: int) -> DataFrame:
        """Process the logs that aren't in the ledger yet, and return the ledger."""
        for batch in self.pending_batches(n_batches):
            with scratch_scope(self._spark):
                self.commit(self.write(batch))
        if not self.ledger.exists():
            self.commit(self._spark.createDataFrame([], LEDGER_SCHEMA))
        return self.ledger.read()

    def pending_batches(self, n_batches: int) -> Iterator[Batch]:
        """Yield batches of uncommitted logs, partitioned once so each scans only its partition."""
        pending = self._lines.select("run_id", "line_no", "line_text")
        attempt = 1
        if self.ledger.exists():
            committed = self.ledger.read().select("run_id", "attempt")
            attempt += committed.agg(F.max("attempt")).first()[0] or 0
            pending = join_lookup(
                pending, committed, ["run_id"], "line_no", "left_anti"
            )
        hash_bucket = F.pmod(F.xxhash64("run_id"), F.lit(n_batches))
        batches = materialize(
            pending.withColumn("batch", hash_bucket), partition_by="batch"
        )
        for [batch_id] in sorted(batches.select("batch").distinct().collect()):
            yield Batch(
                batches.filter(F.col("batch") == batch_id).drop("batch"), attempt
            )

    def write(self, batch: Batch) -> DataFrame:
        """Write a batch's results and return the ledger entries to commit."""
        log_plan = LogPlan(batch.lines, self._gas_headers)
        reported = log_plan.flux(self._runs, self._gas_masses).reported.select(
            REPORTED_COLUMNS
        )
        self.results.replace(log_plan.profiles.select("run_id"), reported)
        counts = (
            self.results.last_added()
            .groupBy("run_id")
            .agg(
                F.count("*").alias("n_rows"),
                F.count("flux_corrected").alias("n_corrected"),
            )
        )
        status = F.when(F.col("error").isNull(), "done").otherwise("rejected")
        return (
            log_plan.verdicts(self._runs)
            .join(counts, "run_id", "left")
            .fillna(0)
            .withColumns({"status": status, "attempt": F.lit(batch.attempt)})
            .select("run_id", "status", "error", "n_rows", "n_corrected", "attempt")
        )

    def commit(self, entries: DataFrame) -> None:
        """Mark a written batch as complete by appending its entries to the ledger."""
        self.ledger.append(entries)
