"""Streaming jobs for logs that arrive as complete files, or line by line as they are written."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soilbreath.functions.times import FORMAT_NUMBERS
from soilbreath.gases import default_gas_masses
from soilbreath.operators.clock import extend_format_trials, evaluate_time_formats
from soilbreath.operators.layout import data_lines
from soilbreath.operators.verdicts import (
    DUPLICATE_RUN_ID,
    PROFILE_COLUMNS,
    validate_files,
    profile_logs,
)
from soilbreath.plans.logs import LogPlan, standardize
from soilbreath.scale.salting import filter_by_ids
from soilbreath.scale.scratch import materialize_lookup
from soilbreath.session import read_with_defaults
from soilbreath.sources.filesystem import qualify_path
from soilbreath.sources.text_reader import (
    SMALL_FILE_DEFAULTS,
    TextFiles,
    list_folder,
    materialize_file_batch,
    read_folder_stream,
)
from soilbreath.streaming.job import StreamJob


class FinishedLogs(StreamJob):
    """Computes slot statistics for each log in a drop folder, or writes its lines to `quarantine`.

    Logs are named `<run_id>.<any extension>` and must appear atomically, for example by a rename
    from a name starting with `_` or a dot. Each file gets a row in `verdicts`. Files with a
    duplicate run id are all rejected there, and any results from the first of them are deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_folder: str,
        runs: DataFrame,
        gas_headers: DataFrame | None = None,
        gas_masses: DataFrame | None = None,
    ):
        super().__init__(spark, output_folder)
        self._runs, self._gas_headers = runs, gas_headers
        self._gas_masses = gas_masses or default_gas_masses(self.spark)
        self._verdicts = self.table("verdicts")

    def watch(self, inbox: str, **options) -> DataFrame:
        def read_stream(session: SparkSession) -> DataFrame:
            return read_folder_stream(session.readStream.options(**options), inbox)

        return read_with_defaults(self.spark, SMALL_FILE_DEFAULTS, read_stream)

    def land(self, batch: DataFrame) -> TextFiles:
        return materialize_file_batch(self.spark, batch, "run_id")

    def apply(self, batch: TextFiles, label: str) -> None:
        plan = LogPlan(batch.lines, self._gas_headers)
        validations = self._with_namesakes(
            validate_files(batch.files, plan.verdicts(self._runs))
            .join(batch.files.select("run_id", "named_id"), "run_id")
            .withColumn("run_id", F.col("named_id"))
            .drop("named_id")
        )
        unique_runs = validations.filter(~F.col("error").eqNullSafe(DUPLICATE_RUN_ID))
        flux, rejected = plan.flux_and_rejected(
            self._runs, self._gas_masses, unique_runs
        )
        affected_runs = validations.select("run_id")
        self.table("quarantine").replace(affected_runs, rejected, label)
        self.results.replace(affected_runs, flux.slot_statistics, label)
        # Commit this last so a replayed batch doesn't flag its own files as duplicates.
        self._verdicts.replace(affected_runs, validations, label)

    def account_for(self, inbox: str) -> DataFrame:
        """List every file now in the inbox with its `error`, or the reason it hasn't been read."""
        validations = self._verdicts.read().select("file_path", "run_id", "error")
        relative_path = F.replace("file_path", F.lit(qualify_path(self.spark, inbox)))
        reason = F.when(relative_path.rlike("/[_.]"), "hidden_name").otherwise(
            "empty_or_new"
        )
        return (
            list_folder(self.spark, inbox)
            .join(validations, "file_path", "left")
            .withColumn(
                "error",
                F.when(F.col("run_id").isNull(), reason).otherwise(F.col("error")),
            )
        )

    def _with_namesakes(self, files: DataFrame) -> DataFrame:
        """Add previously validated files for these runs, and reject all with a duplicate run id."""
        if self._verdicts.exists():
            files = materialize_lookup(files)
            run_ids = files.select("run_id").distinct()
            files = files.unionByName(
                filter_by_ids(self._verdicts.read(), run_ids, F.lit(0))
            )
        is_duplicate = F.count("*").over(Window.partitionBy("run_id")) > 1
        error = F.when(is_duplicate, DUPLICATE_RUN_ID).otherwise(F.col("error"))
        return materialize_lookup(files.withColumn("error", error))


class GrowingLogs(StreamJob):
    """Maintains concentrations in mol/L for logs whose lines arrive exactly once, in any order.

    Appended lines are processed incrementally. A log that receives out-of-order lines, or has no
    header yet, is revalidated against all its `lines`. Stored rows are replaced only when a log's
    validation result, layout or time format changes.
    """

    input_table = "log_lines"

    def __init__(
        self,
        spark: SparkSession,
        output_folder: str,
        gas_headers: DataFrame | None = None,
    ):
        super().__init__(spark, output_folder)
        self._gas_headers = gas_headers
        self._lines, self._evidence = self.table("lines"), self.table("evidence")

    def apply(self, batch: DataFrame, label: str) -> None:
        self._lines.append(batch, label)
        log_stats = materialize_lookup(self._update_evidence(batch))
        changed = profiles = _build_profiles(log_stats)
        if self._evidence.exists():
            changed = materialize_lookup(
                profiles.subtract(_build_profiles(self._evidence.read()))
            )

        logs_to_reprocess = changed.filter("error IS NULL")
        logs_to_append = profiles.filter("error IS NULL").join(
            changed, "run_id", "left_anti"
        )
        reprocessed_lines = data_lines(
            self._all_lines_of(logs_to_reprocess), logs_to_reprocess
        )
        rows = reprocessed_lines.unionByName(data_lines(batch, logs_to_append))
        self.results.replace(
            changed.select("run_id"), standardize(rows, "line_no"), label
        )
        # Commit this last so a replayed batch detects the same changes.
        self._evidence.replace(log_stats.select("run_id"), log_stats, label)

    def _update_evidence(self, batch: DataFrame) -> DataFrame:
        if not self._evidence.exists():
            return self._examine(batch)
        affected_runs = batch.groupBy("run_id").agg(
            F.min("line_no").alias("first_new_line")
        )
        appended_logs = materialize_lookup(
            self._evidence.read()
            .join(affected_runs, "run_id")
            .filter("first_new_line > last_data_line")
            .drop("first_new_line")
        )
        rescan_lines = self._all_lines_of(
            affected_runs.join(appended_logs, "run_id", "left_anti")
        )
        return self._examine(rescan_lines).unionByName(_extend(appended_logs, batch))

    def _examine(self, lines: DataFrame) -> DataFrame:
        log_stats = LogPlan(lines, self._gas_headers).evidence
        untracked_columns = [
            "n_lines",
            "is_long",
            "timed_preamble",
            "n_rows",
            "orders_differ",
        ]
        return _with_last_line_text(log_stats.drop(*untracked_columns), lines)

    def _all_lines_of(self, logs: DataFrame) -> DataFrame:
        return filter_by_ids(self._lines.read(), logs.select("run_id"), "line_no")


def _extend(log_stats: DataFrame, batch: DataFrame) -> DataFrame:
    """Update time format statistics with appended lines, which can't change a log's layout."""
    overlap = log_stats.selectExpr(
        "run_id", "last_data_line AS line_no", "last_text AS line_text"
    )
    tail_lines = batch.unionByName(overlap)
    layouts = log_stats.select("run_id", "separator", "first_data_line")
    trials = extend_format_trials(
        log_stats, evaluate_time_formats(data_lines(tail_lines, layouts))
    )
    unchanged_stats = log_stats.drop("last_text", *trials.drop("run_id").columns)
    return _with_last_line_text(unchanged_stats.join(trials, "run_id"), tail_lines)


def _with_last_line_text(log_stats: DataFrame, lines: DataFrame) -> DataFrame:
    last_text = F.max_by("line_text", "line_no").alias("last_text")
    last_lines = lines.filter("line_text <> ''").groupBy("run_id").agg(last_text)
    return log_stats.join(last_lines, "run_id", "left")


def _build_profiles(log_stats: DataFrame) -> DataFrame:
    return profile_logs(log_stats, FORMAT_NUMBERS).select("run_id", *PROFILE_COLUMNS)
