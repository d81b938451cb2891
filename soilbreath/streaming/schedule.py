"""Streaming jobs on the live feed that depend on each run's schedule.

A late reading can change a run's origin or a slot's start, so these jobs persist all `readings`.
Readings are stored in arrival order, and a batch that needs some of them pushes down a time range
filter so that Parquet skips the rest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soilbreath.functions.times import add_minutes
from soilbreath.operators.blank import SINGLE
from soilbreath.operators.feed import measured_gases_bitmask
from soilbreath.operators.schedule import (
    label_slots,
    mark_settling,
    run_origin,
    timed_seq,
)
from soilbreath.operators.settings import valid_settings
from soilbreath.operators.statistics import (
    SLOT_COLUMNS,
    correct_slots,
    flux_moments,
    merge_moments,
)
from soilbreath.plans import FeedPlan
from soilbreath.plans.feed import build_feed_flux_plan
from soilbreath.plans.flux import FLUX_INPUTS
from soilbreath.scale.ranges import build_pushdown_filter
from soilbreath.scale.salting import block_index, join_lookup, filter_by_ids
from soilbreath.scale.scratch import materialize, materialize_lookup
from soilbreath.sources.stored_table import StoredTable
from soilbreath.streaming.job import StreamJob
from soilbreath.streaming.repeats import deduplicate_stream

# Longer than any interval between two real timestamps, but small enough not to overflow.
_UNBOUNDED_MINUTES = 6e9
_CYCLE_KEY = ["run_id", "cycle"]


class LiveSlotStatistics(StreamJob):
    """Incrementally updates blank-corrected slot statistics while runs are in progress.

    Each batch is merged into the stored per-slot `moments`. The few readings that are still
    `settling` are also stored, because they may be included if their slot's start moves earlier.
    A run's other readings are reprocessed only if its origin changes or it reports a new gas.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_folder: str,
        runs: DataFrame,
        gas_masses: DataFrame,
    ):
        super().__init__(spark, output_folder)
        self._settings = valid_settings(runs)
        self._gas_masses = gas_masses
        self._readings, self._seen = self.table("readings"), self.table("runs_seen")
        self._moments, self._settling = self.table("moments"), self.table("settling")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.drop("received_at"))

    def apply(self, batch: DataFrame, label: str) -> None:
        self._readings.append(batch, label)
        run_info = materialize_lookup(self._run_facts(batch))
        is_first_batch = not self._seen.exists()
        readings = (
            batch if is_first_batch else self._with_earlier_readings(batch, run_info)
        )
        marked = _materialize_marked_readings(readings, run_info)
        moments = flux_moments(
            build_feed_flux_plan(marked.filter("settled"), self._gas_masses).fluxes
        )
        cycles = marked.select(_CYCLE_KEY).distinct()
        if is_first_batch:
            cycles = materialize_lookup(cycles)
        else:
            cycles, moments = self._merge_with_stored(cycles, moments, run_info)
        moments = materialize_lookup(moments)

        # Each table depends on itself and tables written later, so a replay sees the same input.
        affected_cycles = cycles.union(
            moments.filter("NOT is_blank").select(_CYCLE_KEY)
        ).distinct()
        self.results.replace(
            affected_cycles, correct_slots(moments).select(SLOT_COLUMNS), label
        )
        self._moments.replace(
            cycles, moments.join(cycles, _CYCLE_KEY, "left_semi"), label
        )
        settling = marked.filter("NOT settled").select(*batch.columns, "cycle")
        self._settling.replace(cycles, settling, label)
        state = run_info.select(
            "run_id", "first_seq", "origin", "measured", "earliest", "latest"
        )
        self._seen.replace(state.select("run_id"), state, label)

    def _merge_with_stored(
        self, cycles: DataFrame, moments: DataFrame, run_info: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return changed cycles, including old ones of `moved` runs, and the moments to correct."""
        stored = materialize_lookup(_stored_rows_for_runs(self._moments, run_info))
        for existing in (
            stored,
            _stored_rows_for_runs(self._settling, run_info.filter("moved")),
        ):
            cycles = cycles.union(existing.filter("moved").select(_CYCLE_KEY))
        cycles = materialize_lookup(cycles.distinct())
        valid_moments = stored.filter("NOT moved").drop("moved")
        merged = merge_moments(
            valid_moments.join(cycles, _CYCLE_KEY, "left_semi"), moments
        )
        return cycles, merged.unionByName(_dependent_moments(valid_moments, cycles))

    def _with_earlier_readings(
        self, batch: DataFrame, run_info: DataFrame
    ) -> DataFrame:
        """Union the batch with its cycles' settling readings, or all readings of `moved` runs."""
        unchanged = run_info.filter("NOT moved")
        new = label_slots(
            join_lookup(batch.dropna(subset="datetime"), unchanged, ["run_id"], "seq")
        )
        settling = _stored_rows_for_runs(self._settling, unchanged).join(
            new.select(_CYCLE_KEY).distinct(), _CYCLE_KEY, "left_semi"
        )
        reloaded = _filter_by_time_range(
            self._readings.read(),
            run_info.filter("moved"),
            F.col("earliest"),
            F.col("latest"),
        )
        first, second, third = (
            df.select(batch.columns) for df in (new, settling, reloaded)
        )
        return materialize(first.union(second).union(third))

    def _run_facts(self, batch: DataFrame) -> DataFrame:
        """Return metadata for the batch's runs, with `moved` set if the origin or gases changed."""
        partials = batch.groupBy("run_id").agg(
            F.min(timed_seq()).alias("first_seq"),
            run_origin(),
            measured_gases_bitmask(),
            F.min("datetime").alias("earliest"),
            F.max("datetime").alias("latest"),
            F.lit(True).alias("is_new"),
        )
        if self._seen.exists():
            existing = filter_by_ids(
                self._seen.read(), partials.select("run_id"), F.lit(0)
            )
            partials = partials.unionByName(existing.withColumn("is_new", F.lit(False)))

        def get_previous(name: str) -> Column:
            return F.min(F.when(~F.col("is_new"), F.col(name)))

        origin = F.min_by("origin", "first_seq")
        measured = F.bit_or("measured")
        has_changed = (origin != get_previous("origin")) | (
            measured != get_previous("measured")
        )
        run_info = partials.groupBy("run_id").agg(
            F.min("first_seq").alias("first_seq"),
            origin.alias("origin"),
            measured.alias("measured"),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
            has_changed.eqNullSafe(True).alias("moved"),
        )
        return run_info.join(self._settings, "run_id")


class RunStatusBoard(StreamJob):
    """Tracks each run's latest reading, its slot and status (measuring, settling or overrun)."""

    def __init__(self, spark: SparkSession, output_folder: str, runs: DataFrame):
        super().__init__(spark, output_folder)
        self._settings = valid_settings(runs)
        self._readings = self.table("readings")

    def read(self) -> DataFrame:
        return self.results.read().drop("first_seq", "origin")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.select("run_id", "seq", "datetime").dropna())

    def apply(self, batch: DataFrame, label: str) -> None:
        self._readings.append(batch, label)
        partials = batch.selectExpr(
            "*", "1L AS n_readings", "seq AS first_seq", "datetime AS origin"
        )
        if self.results.exists():
            existing = (
                self.results.read()
                .withColumnsRenamed({"last_seq": "seq", "last_datetime": "datetime"})
                .join(batch.select("run_id").distinct(), "run_id")
            )
            partials = partials.unionByName(existing.select(partials.columns))
        progress = partials.groupBy("run_id").agg(
            F.sum("n_readings").alias("n_readings"),
            F.min("first_seq").alias("first_seq"),
            F.min_by("origin", "first_seq").alias("origin"),
            F.max("seq").alias("last_seq"),
            F.max_by("datetime", "seq").alias("datetime"),
        )
        latest = materialize_lookup(
            label_slots(progress.join(self._settings, "run_id"))
        )

        # Whether the latest reading is settled depends only on readings since its slot started.
        elapsed = F.col("elapsed_minutes")
        slot_start = _time_lower_bound(
            elapsed - F.pmod(elapsed, F.col("minutes_per_sample"))
        )
        recent = _filter_by_time_range(
            self._readings.read(), latest, slot_start, F.col("datetime")
        )
        run_info = latest.select(
            *progress.drop("run_id", "datetime").columns, *self._settings.columns
        )
        marked = mark_settling(
            label_slots(join_lookup(recent, run_info, ["run_id"], "seq"))
        )
        status = F.when(F.col("overrun"), "overrun").when(F.col("settled"), "measuring")
        rows = marked.filter("seq = last_seq").select(
            *progress.drop("datetime").columns,
            F.col("datetime").alias("last_datetime"),
            "cycle",
            "sample",
            status.otherwise("settling").alias("status"),
        )
        self.results.replace(latest.select("run_id"), rows, label)


def _materialize_marked_readings(readings: DataFrame, run_info: DataFrame) -> DataFrame:
    """Materialize the readings with the `settled` flag and the flux input columns.

    Only runs whose given readings span multiple blocks need a second pass to find slot starts.
    """
    is_long = (block_index(F.min("seq")) != block_index(F.max("seq"))).alias("is_long")
    runs = materialize_lookup(
        run_info.join(readings.groupBy("run_id").agg(is_long), "run_id")
    )
    output_columns = dict.fromkeys(
        [*readings.columns, *FLUX_INPUTS, "measured", "settled"]
    )
    return materialize(FeedPlan(readings, runs).marked.select(*output_columns))


def _stored_rows_for_runs(table: StoredTable, run_info: DataFrame) -> DataFrame:
    """Return the stored rows for the given runs, joined with each run's `moved` flag."""
    run_rows = filter_by_ids(table.read(), run_info.select("run_id"), "cycle")
    return join_lookup(
        run_rows, run_info.select("run_id", "moved"), ["run_id"], "cycle"
    )


def _dependent_moments(stored: DataFrame, cycles: DataFrame) -> DataFrame:
    """Return stored moments of unchanged cycles that must be corrected with the changed ones.

    These are a run's blank cycle, which its other cycles depend on, or all of those if it changed.
    """
    unchanged = stored.join(cycles, _CYCLE_KEY, "left_anti").filter(
        F.col("blank_mode") == SINGLE
    )
    blanks = cycles.withColumnRenamed("cycle", "blank_cycle")
    affected = join_lookup(
        unchanged, blanks, ["run_id", "blank_cycle"], "cycle", "left_semi"
    )
    return unchanged.filter("is_blank").unionByName(affected)


def _time_lower_bound(elapsed_minutes: Column) -> Column:
    """Return a timestamp at most one minute before all readings with the given elapsed minutes."""
    clamped = F.signum(elapsed_minutes) * F.least(
        F.abs(elapsed_minutes), F.lit(_UNBOUNDED_MINUTES)
    )
    return add_minutes(F.col("origin"), clamped.cast("long") - 1)


def _filter_by_time_range(
    readings: DataFrame, runs: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Return the given runs' readings between each run's `start` and `end`, inclusive."""
    time_ranges = runs.select("run_id", start.alias("start"), end.alias("end"))
    pushdown_filter = build_pushdown_filter(time_ranges, "datetime")
    return (
        join_lookup(readings.filter(pushdown_filter), time_ranges, ["run_id"], "seq")
        .filter("datetime BETWEEN start AND end")
        .drop("start", "end")
    )
