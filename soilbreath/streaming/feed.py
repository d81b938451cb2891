"""Streaming jobs on the live feed that don't require run settings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilbreath.functions.times import (
    add_minutes,
    period_number,
    period_start,
    seconds_between,
)
from soilbreath.operators.feed import gas_concentrations
from soilbreath.scale.ordering import merge_intervals, with_previous
from soilbreath.scale.ranges import build_pushdown_filter
from soilbreath.scale.salting import join_lookup
from soilbreath.scale.scratch import materialize, materialize_lookup
from soilbreath.streaming.job import StreamJob
from soilbreath.streaming.repeats import deduplicate_stream


class StandardizedReadings(StreamJob):
    """Appends deduplicated readings, one row per gas in mol/L. Null timestamps go to `untimed`."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream)

    def apply(self, batch: DataFrame, label: str) -> None:
        self.table("untimed").append(batch.filter("datetime IS NULL"), label)
        rows = gas_concentrations(batch.filter("datetime IS NOT NULL"))
        self.results.append(
            rows.select("run_id", "seq", "datetime", "gas", "concentration"), label
        )


class ConcentrationWindows(StreamJob):
    """Maintains concentration count, mean, min and max per run, gas and tumbling window.

    Each batch's aggregates are merged into the matching stored windows. No other windows are read.
    """

    window_minutes = 10
    _KEY = ("run_id", "gas", "window_start")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.filter("datetime IS NOT NULL"))

    def apply(self, batch: DataFrame, label: str) -> None:
        window_index = period_number(F.col("datetime"), self.window_minutes)
        readings = batch.withColumn(
            "window_start", period_start(window_index, self.window_minutes)
        )
        stat_exprs = [
            f"concentration AS {name}_concentration" for name in ("mean", "min", "max")
        ]
        partials = gas_concentrations(readings).selectExpr(
            "*", "1L AS n_values", *stat_exprs
        )
        windows = new = materialize_lookup(self._merge(partials))
        if self.results.exists():
            time_ranges = new.selectExpr(
                "run_id", "window_start AS start", "window_start AS end"
            )
            existing = self.results.read().filter(
                build_pushdown_filter(time_ranges, "window_start")
            )
            windows = self._merge(
                new.unionByName(existing.join(new, list(self._KEY), "left_semi"))
            )
        self.results.replace(new.select(*self._KEY), windows, label)

    def _merge(self, partials: DataFrame) -> DataFrame:
        weighted_sum = F.sum(F.col("n_values") * F.col("mean_concentration"))
        return partials.groupBy(*self._KEY).agg(
            F.sum("n_values").alias("n_values"),
            (weighted_sum / F.sum("n_values")).alias("mean_concentration"),
            F.min("min_concentration").alias("min_concentration"),
            F.max("max_concentration").alias("max_concentration"),
        )


class MeasuringSessions(StreamJob):
    """Sessionizes each run's readings and records the outage duration before each session.

    New readings are merged into the stored sessions, so earlier readings are never reprocessed.
    Spark's session windows aren't used because they require a watermark, which drops late data.
    """

    outage_minutes = 5

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.select("run_id", "seq", "datetime").dropna())

    def apply(self, batch: DataFrame, label: str) -> None:
        affected_runs = batch.select("run_id").distinct()
        minute = period_number(F.col("start"))
        # Readings in the same `outage_minutes` bucket always belong to the same session.
        intervals = (
            batch.groupBy(
                "run_id", period_number(F.col("datetime"), self.outage_minutes)
            )
            .agg(
                F.min("datetime").alias("start"),
                F.max("datetime").alias("end"),
                F.count("*").alias("n"),
            )
            .select("run_id", "start", "end", "n")
        )
        if self.results.exists():
            existing = self.results.read().selectExpr(
                "run_id",
                "session_start AS start",
                "session_end AS end",
                "n_readings AS n",
            )
            intervals = intervals.unionByName(
                join_lookup(existing, affected_runs, ["run_id"], minute)
            )

        merged = merge_intervals(
            materialize(intervals),
            ["run_id"],
            minute,
            lambda end, start: start < add_minutes(end, self.outage_minutes),
        )
        sessions = with_previous(
            merged.withColumn("minute", minute), ["run_id"], "minute", ["end"]
        )
        rows = sessions.select(
            "run_id",
            F.col("start").alias("session_start"),
            F.col("end").alias("session_end"),
            F.col("n").alias("n_readings"),
            seconds_between(F.col("previous_end"), F.col("start")).alias(
                "outage_before_s"
            ),
        )
        self.results.replace(affected_runs, rows, label)
