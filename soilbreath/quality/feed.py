"""Data quality checks for the live feed, its timestamps and channels. None require run settings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilbreath.functions.times import period_number
from soilbreath.operators.feed import (
    GAS_COLUMNS,
    deduplicate_readings,
    unpivot_gas_values,
    is_late,
)
from soilbreath.scale.ordering import (
    deduplicate_in_blocks,
    merge_intervals,
    with_preceding_aggregates,
    with_previous,
)
from soilbreath.scale.ranges import explode_range
from soilbreath.scale.scratch import materialize


def feed_health(readings: DataFrame) -> DataFrame:
    """Count duplicate, missing and late readings, and timestamp anomalies, for each run."""
    delivery_counts = (
        readings.groupBy("run_id", "seq", "datetime", "received_at")
        .agg(F.count("*").alias("n_copies"))
        .withColumn("untimed", F.col("datetime").isNull())
    )
    n_readings = F.count("*")
    return (
        with_previous(delivery_counts, ["run_id", "untimed"], "seq", ["datetime"])
        .groupBy("run_id")
        .agg(
            n_readings.alias("n_readings"),
            (F.sum("n_copies") - n_readings).alias("n_repeats"),
            (F.max("seq") - (n_readings - 1) - F.min("seq")).alias("n_lost"),
            F.count_if("untimed").alias("n_untimed"),
            (F.count("datetime") - F.count_distinct("datetime")).alias("n_same_time"),
            F.count_if(F.col("datetime") < F.col("previous_datetime")).alias(
                "n_backward"
            ),
            F.count_if(is_late()).alias("n_late"),
        )
    )


def overlapping_runs(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Find pairs of runs whose time ranges overlap on the same analyser.

    When an analyser's runs are ranked by start time, those starting during a given run have
    consecutive ranks. A single sweep-line pass over the start and end events finds that rank range,
    so only overlapping pairs are generated.
    """
    analysers = runs.filter("analyser_id IS NOT NULL").select("run_id", "analyser_id")
    intervals = materialize(
        readings.groupBy("run_id")
        .agg(F.min("datetime").alias("start"), F.max("datetime").alias("end"))
        .filter("end > start")
        .join(analysers, "run_id")
    )
    events = intervals.selectExpr(
        "*", "stack(2, start, 1L, end, 0L) AS (time, is_start)"
    )
    ranked = materialize(
        with_preceding_aggregates(
            events,
            ["analyser_id"],
            period_number(F.col("time")),
            ["time", "is_start", "run_id"],
            n_started=(F.sum, F.col("is_start")),
        )
        .fillna(0, "n_started")
        .groupBy(intervals.columns)
        .agg(
            F.min("n_started").alias("own_rank"),
            F.max("n_started").alias("started_by_end"),
        )
    )
    earlier_runs = explode_range(
        ranked, F.col("own_rank") + 1, F.col("started_by_end") - 1, "rank"
    )
    later_runs = ranked.selectExpr(
        "analyser_id",
        "own_rank AS rank",
        "run_id AS later_run",
        "start AS overlap_start",
        "end AS later_end",
    )
    return earlier_runs.join(later_runs, ["analyser_id", "rank"]).select(
        "analyser_id",
        F.least("run_id", "later_run").alias("run_a"),
        F.greatest("run_id", "later_run").alias("run_b"),
        "overlap_start",
        F.least("end", "later_end").alias("overlap_end"),
    )


def stuck_channels(readings: DataFrame, min_length: int = 4) -> DataFrame:
    """Find streaks of identical consecutive values in a gas channel. Nulls don't break a streak."""
    channel_keys = ["run_id", "gas"]
    deduplicated = deduplicate_in_blocks(
        readings.select("run_id", "seq", *GAS_COLUMNS), ["run_id"], "seq"
    )
    equal_pairs = materialize(
        with_previous(
            unpivot_gas_values(deduplicated), channel_keys, "seq", ["seq", "value"]
        )
        .filter("value = previous_value")
        .selectExpr(
            *channel_keys, "value", "previous_seq AS start", "seq AS end", "1L AS n"
        )
    )
    streaks = merge_intervals(
        equal_pairs, [*channel_keys, "value"], "start", lambda end, start: start <= end
    )
    return streaks.selectExpr(
        *channel_keys,
        "start AS first_seq",
        "end AS last_seq",
        "n + 1 AS n_values",
        "value AS stuck_value",
    ).filter(F.col("n_values") >= min_length)


def noy_closure(
    readings: DataFrame, abs_tol_ppm: float = 0.001, rel_tol: float = 0.02
) -> DataFrame:
    """Summarize the residuals between the logged NOY-NO channel and NOY minus NO for each run."""
    residual = F.abs(F.col("noy_ppm") - F.col("no_ppm") - F.col("noy_no_ppm"))
    exceeds_tolerance = residual > abs_tol_ppm + rel_tol * F.abs("noy_ppm")
    return (
        deduplicate_readings(readings.filter(residual.isNotNull()))
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(exceeds_tolerance).alias("n_off"),
            F.min(F.when(exceeds_tolerance, F.col("seq"))).alias("first_off_seq"),
            F.avg(residual).alias("mean_residual_ppm"),
            F.max(residual).alias("max_residual_ppm"),
        )
    )
