"""Blank baseline analysis: interpolation, drift and detection limits for corrected fluxes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilbreath.functions.numbers import all_equal, stable_avg
from soilbreath.functions.times import micros_between, minutes_between
from soilbreath.operators.blank import MULTIPLEXED, subtract_blank
from soilbreath.scale.ordering import with_neighbours
from soilbreath.scale.salting import join_lookup
from soilbreath.scale.scratch import materialize


def interpolate_blank(fluxes: DataFrame) -> DataFrame:
    """Correct multiplexed runs with a baseline linearly interpolated between consecutive blanks.

    Each cycle's blank is an anchor point. A reading lies between its own cycle's anchor and a
    neighbouring one, so neighbours are looked up per cycle, which avoids sorting the readings.
    """
    multiplexed = fluxes.filter(F.col("blank_mode") == MULTIPLEXED).withColumn(
        "time", micros_between(F.col("origin"), F.col("datetime"))
    )
    is_valid_blank = F.col("is_blank") & F.col("flux").isNotNull()
    blank_time = F.when(is_valid_blank, F.col("time"))
    anchor = F.struct(
        ((F.min(blank_time) + F.max(blank_time)) / 2).alias("time"),
        stable_avg(F.when(is_valid_blank, F.col("flux"))).alias("flux"),
    )
    keys = ["run_id", "gas", "cycle"]
    cycles = materialize(
        multiplexed.groupBy(keys).agg(
            F.when(F.bool_or(is_valid_blank), anchor).alias("own")
        )
    )
    cycle_anchor, time = F.col("own"), F.col("time")
    anchors = materialize(
        with_neighbours(cycles, ["run_id", "gas"], "cycle", cycle_anchor)
    )

    left = F.when(cycle_anchor["time"] <= time, cycle_anchor).otherwise(
        F.col("before.value")
    )
    right = F.when(cycle_anchor["time"] > time, cycle_anchor).otherwise(
        F.col("after.value")
    )
    weight = (time - left["time"]) / (right["time"] - left["time"])
    interpolated = left["flux"] + (right["flux"] - left["flux"]) * weight
    return subtract_blank(
        join_lookup(
            multiplexed.filter("NOT is_blank"), anchors, keys, "seq"
        ).withColumn(
            "flux_blank_avg", F.coalesce(interpolated, left["flux"], right["flux"])
        )
    )


def blank_drift(fluxes: DataFrame) -> DataFrame:
    """Fit a least-squares line to blank fluxes per run and gas, with t = 0 at the first blank."""
    hours = F.col("hours")
    span_hours = minutes_between(F.min("datetime"), F.max("datetime")) / 60
    ols_slope = F.try_divide(F.covar_pop("flux", hours), F.var_pop(hours))
    slope = F.when(span_hours > 0, F.when(all_equal("flux"), 0.0).otherwise(ols_slope))
    return (
        fluxes.filter("is_blank AND flux IS NOT NULL")
        .withColumn("hours", minutes_between(F.col("origin"), F.col("datetime")) / 60)
        .groupBy("run_id", "gas")
        .agg(
            F.count("*").alias("n_values"),
            span_hours.alias("span_hours"),
            slope.alias("drift_per_hour"),
            (stable_avg("flux") - slope * (F.avg(hours) - F.min(hours))).alias(
                "start_flux"
            ),
        )
    )


def detection_limits(slots: DataFrame, n_deviations: float = 3) -> DataFrame:
    """Flag slots that exceed the detection limit and combine the slot and blank standard errors."""
    limit = n_deviations * F.col("flux_blank_std")
    slot_variance = F.try_divide(F.col("flux_corrected_std") ** 2, F.col("n_values"))
    blank_variance = F.try_divide(F.col("flux_blank_std") ** 2, F.col("blank_n_values"))
    return slots.select(
        "run_id",
        "cycle",
        "sample",
        "gas",
        "flux_corrected_avg",
        limit.alias("detection_limit"),
        (F.abs("flux_corrected_avg") > limit).alias("detected"),
        F.sqrt(slot_variance + blank_variance).alias("total_sem"),
    )
