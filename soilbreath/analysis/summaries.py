"""Archive-wide summary aggregations by gas, site and time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soilbreath.functions.numbers import steady_std
from soilbreath.functions.times import period_number, year_month
from soilbreath.operators.statistics import measured_slots
from soilbreath.scale.salting import fits_broadcast, join_lookup

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# 2^14 registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def flux_rollup(slots: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate slot fluxes per gas by site and month, by site, by month and in total."""
    monthly_run_stats = (
        measured_slots(slots)
        .groupBy(
            "run_id", "gas", year_month(F.col("first_datetime")).alias("year_month")
        )
        .agg(
            F.count("*").alias("n"),
            F.sum("value").alias("total"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
    grouping_sets = [
        ["gas", "site", "year_month"],
        ["gas", "site"],
        ["gas", "year_month"],
        ["gas"],
    ]
    metrics = {
        "n_runs": F.count_distinct("run_id"),
        "n_slots": F.sum("n"),
        "mean_flux": F.sum("total") / F.sum("n"),
        "min_flux": F.min("lowest"),
        "max_flux": F.max("highest"),
    }
    return (
        monthly_run_stats.join(runs.select("run_id", _site_or_unknown()), "run_id")
        .groupingSets(grouping_sets, "gas", "site", "year_month")
        .agg(_rollup_level(), *[metric.alias(name) for name, metric in metrics.items()])
        .fillna("all", ["site", "year_month"])
        .select("gas", "level", "site", "year_month", *metrics)
    )


def diurnal_profile(corrected_fluxes: DataFrame, runs: DataFrame) -> DataFrame:
    """Average corrected flux by site, gas and hour of day, weighting runs of any length equally."""
    return (
        corrected_fluxes.filter("flux_corrected IS NOT NULL")
        .groupBy("run_id", "gas", F.hour("datetime").alias("hour_of_day"))
        .agg(F.count("*").alias("n"), F.avg("flux_corrected").alias("run_mean"))
        .join(runs.select("run_id", _site_or_unknown()), "run_id")
        .groupBy("site", "gas", "hour_of_day")
        .agg(
            F.count("*").alias("n_runs"),
            F.sum("n").alias("n_values"),
            F.avg("run_mean").alias("mean_flux"),
            steady_std("run_mean").alias("std_flux"),
        )
    )


def flux_quantiles(corrected_fluxes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate `PERCENTILES` of corrected flux per gas, within a rank error of 1 / `accuracy`."""
    quantiles = F.percentile_approx(
        "flux_corrected", [pct / 100 for pct in PERCENTILES], accuracy
    )
    pct = F.lit(list(PERCENTILES))[F.col("index")]
    return (
        corrected_fluxes.filter("flux_corrected IS NOT NULL")
        .groupBy("gas")
        .agg(F.count("*").alias("n_values"), quantiles.alias("quantiles"))
        .select(
            "gas", "n_values", F.posexplode("quantiles").alias("index", "flux_quantile")
        )
        .select("gas", pct.alias("pct"), "n_values", "flux_quantile")
    )


def usage_sketches(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of distinct (analyser, minute) pairs per site and month.

    Sketches are mergeable, and adding readings is idempotent. Deduplication is only needed before
    a shuffle join, where duplicates would cause skew.
    """
    analysers = runs.filter("analyser_id IS NOT NULL").select(
        "run_id", "analyser_id", _site_or_unknown()
    )
    time = F.col("datetime")
    minutes = readings.filter(time.isNotNull()).select(
        "run_id",
        period_number(time).alias("minute"),
        year_month(time).alias("year_month"),
    )
    if not fits_broadcast(analysers):
        minutes = minutes.distinct()
    return (
        join_lookup(minutes, analysers, ["run_id"], "minute")
        .groupBy("site", "year_month")
        .agg(
            F.hll_sketch_agg(F.xxhash64("analyser_id", "minute"), _SKETCH_BITS).alias(
                "sketch"
            )
        )
    )


def measured_minutes(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate analyser minutes by site and month, by site and in total."""
    minutes = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("measured_minutes")
    return (
        sketches.rollup("site", "year_month")
        .agg(_rollup_level(), minutes)
        .fillna("all", ["site", "year_month"])
        .select("level", "site", "year_month", "measured_minutes")
    )


def _site_or_unknown() -> Column:
    return F.coalesce("site", F.lit("unknown")).alias("site")


def _rollup_level() -> Column:
    by_site = F.grouping("site") == 0
    by_month = F.grouping("year_month") == 0
    level = (
        F.when(by_site & by_month, "site_month")
        .when(by_site, "site")
        .when(by_month, "month")
    )
    return level.otherwise("total").alias("level")
