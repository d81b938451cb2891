"""Means, standard deviations and standard errors for slots and blanks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from soilbreath.functions.numbers import all_equal, is_finite, stable_avg, steady_std
from soilbreath.operators.blank import join_blank_stats

SLOT_GAS_KEY = ["run_id", "cycle", "sample", "gas"]
SERIES_KEY = ["run_id", "sample", "gas"]
SLOT_METRICS = ["flux_corrected_avg", "flux_corrected_std", "flux_corrected_sem"]
SLOT_STATS_COLUMNS = ["flux_blank_avg", *SLOT_METRICS]
METRICS = ["flux", "flux_blank_avg", "flux_corrected", *SLOT_METRICS]
SLOT_COLUMNS = [*SLOT_GAS_KEY, "first_datetime", "n_rows", "n_values", *SLOT_METRICS]


def group_by_slot_or_blank(fluxes: DataFrame) -> GroupedData:
    """Group by slot and gas. Blanks get a null `sample`, so a blank cycle is pooled across samples."""
    sample = F.when(~F.col("is_blank"), F.col("sample")).alias("sample")
    return fluxes.groupBy(
        "run_id", "cycle", sample, "gas", "is_blank", "blank_cycle", "blank_mode"
    )


def flux_moments(fluxes: DataFrame) -> DataFrame:
    """Compute counts, mean and standard deviation of uncorrected flux per slot (or blank) and gas.

    This is the only pass over individual flux values that the slot results require.
    """
    return group_by_slot_or_blank(fluxes).agg(
        F.min("datetime").alias("first_datetime"),
        F.count("*").alias("n_rows"),
        F.count("flux").alias("n_fluxes"),
        stable_avg("flux").alias("flux_avg"),
        steady_std("flux").alias("flux_std"),
    )


def merge_moments(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge the `flux_moments` of two disjoint sets of readings."""
    n, mean = F.col("n_fluxes"), F.col("flux_avg")
    ss_within = F.zeroifnull(F.sum((n - 1) * F.col("flux_std") ** 2))
    ss_between = F.try_divide(
        (F.max(mean) - F.min(mean)) ** 2 * F.min(n) * F.max(n), F.sum(n)
    )
    pooled_mean = F.try_divide(F.sum(n * mean), F.sum(n))
    return group_by_slot_or_blank(earlier.unionByName(later)).agg(
        F.min("first_datetime").alias("first_datetime"),
        F.sum("n_rows").alias("n_rows"),
        F.sum(n).alias("n_fluxes"),
        F.when(all_equal(mean), F.min(mean)).otherwise(pooled_mean).alias("flux_avg"),
        F.sqrt(F.try_divide(ss_within + ss_between, F.sum(n) - 1)).alias("flux_std"),
    )


def blank_means(moments: DataFrame) -> DataFrame:
    """Return the baseline flux for each run, cycle and gas that has blank readings."""
    return moments.filter("is_blank").select(
        "run_id",
        "cycle",
        "gas",
        "blank_mode",
        "n_rows",
        F.col("n_fluxes").alias("n_values"),
        F.col("flux_avg").alias("flux_blank_avg"),
        F.col("flux_std").alias("flux_blank_std"),
    )


def correct_slots(moments: DataFrame) -> DataFrame:
    """Return the non-blank slots with `SLOT_COLUMNS`, their moments and their blank statistics.

    Subtracting a constant shifts the mean but not the standard deviation, so blank correction is
    applied per slot rather than per reading. The standard error's sample size includes rows with
    a null flux.
    """
    blank_avg = F.col("flux_blank_avg")
    std = F.when(is_finite(blank_avg), F.col("flux_std")).when(
        blank_avg.isNotNull() & F.col("flux_std").isNotNull(), float("nan")
    )
    return join_blank_stats(moments, blank_means(moments)).withColumns(
        {
            "n_values": F.when(blank_avg.isNull(), 0).otherwise(F.col("n_fluxes")),
            "flux_corrected_avg": F.col("flux_avg") - blank_avg,
            "flux_corrected_std": std,
            "flux_corrected_sem": std / F.sqrt("n_rows"),
        }
    )


def pack_by_gas(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per key with `figures`, a map from gas to a struct of `columns`."""
    entries = F.collect_list(F.struct("gas", F.struct(*columns)))
    return df.groupBy(*keys).agg(F.map_from_entries(entries).alias("figures"))


def unpack_gas_stats(fluxes: DataFrame) -> DataFrame:
    """Replace the `figures` map with its fields for the row's gas, or nulls if it has no entry."""
    gas_stats = F.try_element_at("figures", "gas")
    return (
        fluxes.withColumn("figures", gas_stats).select("*", "figures.*").drop("figures")
    )


def measured_slots(slots: DataFrame) -> DataFrame:
    """Return the slots with a non-null corrected mean flux, aliased as `value`."""
    return slots.filter("flux_corrected_avg IS NOT NULL").select(
        *SERIES_KEY,
        "cycle",
        "first_datetime",
        F.col("flux_corrected_avg").alias("value")
    )
