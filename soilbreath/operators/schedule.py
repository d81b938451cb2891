"""Assign readings to cycles and samples, and filter out those taken during the settling period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soilbreath.functions.numbers import floor_quotient
from soilbreath.functions.times import whole_minutes_between
from soilbreath.scale.salting import SALT, with_salt

SLOT_KEY = ["run_id", "cycle", "sample"]


def timed_seq() -> Column:
    """Return a reading's `seq`, or null if it has no timestamp."""
    return F.when(F.col("datetime").isNotNull(), F.col("seq"))


def run_origin() -> Column:
    """Aggregate `origin`: the first non-null timestamp by `seq`, not necessarily the earliest."""
    return F.min_by("datetime", timed_seq()).alias("origin")


def label_slots(readings: DataFrame) -> DataFrame:
    """Add `elapsed_minutes`, `cycle`, `sample` and `overrun` to timestamped readings.

    Each row must include its run's `origin` and settings. Readings past the schedule are flagged
    `overrun` and clamped to the last cycle while `sample` keeps rotating; readings before the origin
    can get cycle 0 or less. Settings are never multiplied, so large values cannot overflow.
    """
    n_switches = floor_quotient(F.col("elapsed_minutes"), F.col("minutes_per_sample"))
    completed_cycles = floor_quotient(F.col("switches"), F.col("samples_per_cycle"))
    elapsed = whole_minutes_between(F.col("origin"), F.col("datetime"))
    # Labels are never null. Coalesce makes them non-nullable, so Spark does not recompute them
    # in inferred null filters.
    return (
        readings.withColumn("elapsed_minutes", elapsed)
        .withColumn("switches", n_switches)
        .withColumns(
            {
                "cycle": F.coalesce(
                    F.least(completed_cycles + 1, "total_cycles"), F.lit(0)
                ),
                "sample": F.coalesce(
                    F.pmod("switches", "samples_per_cycle") + 1, F.lit(0)
                ),
                "overrun": completed_cycles >= F.col("total_cycles"),
            }
        )
        .drop("switches")
    )


def mark_settling(labelled_readings: DataFrame) -> DataFrame:
    """Deduplicate readings and add `slot_start` and `settled` (false for `discard_minutes`).

    A slot starts at its earliest observed timestamp, not its scheduled one. Overrun slots are
    unbounded in size, so slots are salted and the true start is propagated to each salt bucket.
    """
    salted = with_salt(labelled_readings, "seq")
    return mark_settling_salted(
        salted.unionByName(start_notices(salted), allowMissingColumns=True)
    )


def start_notices(salted: DataFrame) -> DataFrame:
    """Return a sentinel row at the slot's start for each salt bucket that begins later.

    Nearly all slots fit in a single bucket and need no sentinel.
    """
    return (
        salted.groupBy(*SLOT_KEY, SALT)
        .agg(F.min("datetime").alias("own_start"))
        .withColumn("datetime", F.min("own_start").over(Window.partitionBy(SLOT_KEY)))
        .filter("datetime < own_start")
        .drop("own_start")
    )


def mark_settling_salted(salted: DataFrame) -> DataFrame:
    """Like `mark_settling`, for salted readings already unioned with their `start_notices`.

    One sort both finds the start and makes duplicates adjacent. Sentinel rows have a null `seq`
    and are filtered out.
    """
    window = Window.partitionBy("run_id", SALT, "cycle", "sample").orderBy(
        "datetime", "seq"
    )
    start = F.min("datetime").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    minutes_since_start = whole_minutes_between(F.col("slot_start"), F.col("datetime"))
    return (
        salted.withColumns(
            {"slot_start": start, "previous_seq": F.lag("seq").over(window)}
        )
        .filter("seq IS NOT NULL AND NOT seq <=> previous_seq")
        .withColumn("settled", minutes_since_start >= F.col("discard_minutes"))
        .drop("previous_seq", SALT)
    )


def discard_settling(readings: DataFrame) -> DataFrame:
    """Filter the output of `mark_settling` to settled readings."""
    return readings.filter("settled").drop("settled")
