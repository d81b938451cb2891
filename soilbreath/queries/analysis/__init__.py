"""Analyses of the archive's feed readings and their fluxes."""

from pyspark.sql import DataFrame, SparkSession

from soilbreath.analysis import (
    alignment,
    blanks,
    emissions,
    robust,
    series,
    settling,
    summaries,
)
from soilbreath.queries.feed import CORRECTED_COLUMNS
from soilbreath.queries.inputs import chamber_emissions, feed_plan, flux_plan
from soilbreath.scale.scratch import scratch_path
from soilbreath.sources.archive import Archive
from soilbreath.sources.stored_table import StoredTable


def interpolated_blank_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the fluxes of multiplexed runs using a baseline interpolated between blanks."""
    fluxes = flux_plan(spark, data_dir).store_readings().fluxes
    return blanks.interpolate_blank(fluxes).select(CORRECTED_COLUMNS)


def blank_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline drift rate per run and gas."""
    return blanks.blank_drift(flux_plan(spark, data_dir).fluxes)


def detection_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare slot fluxes with detection limits derived from the blank's noise."""
    return blanks.detection_limits(flux_plan(spark, data_dir).slots)


def settling_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive each run's results are to its settling time."""
    gas_masses = Archive(spark, data_dir)["gas_masses"]
    plan = feed_plan(spark, data_dir).flux(gas_masses, keep_settling=True)
    return settling.settling_sensitivity(plan.fluxes)


def robust_slot_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each slot's median and Huber mean, which are robust to outliers."""
    plan = flux_plan(spark, data_dir).store_readings()
    return robust.robust_slot_means(plan.fluxes, plan.blank_means)


def resample_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample concentrations to one-minute intervals, filling short gaps."""
    return series.resample_minutes(Archive(spark, data_dir)["readings"])


def rolling_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chamber's flux with its trailing three-hour mean."""
    return series.rolling_flux(flux_plan(spark, data_dir).slots)


def gas_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flux correlations and ratios between gases in each chamber."""
    return series.gas_correlations(flux_plan(spark, data_dir).slots)


def align_analysers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match readings of the same gas taken within a minute by two runs of an experiment."""
    archive = Archive(spark, data_dir)
    return alignment.align_analysers(archive["readings"], archive["runs"])


def cumulative_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chamber's total emission or uptake per gas over its run."""
    return emissions.cumulative_emissions(flux_plan(spark, data_dir).slots)


def nitrogen_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chamber's gaseous nitrogen loss, with a breakdown by gas."""
    runs = Archive(spark, data_dir)["runs"]
    return emissions.nitrogen_budget(cumulative_emissions(spark, data_dir), runs)


def treatment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each soil treatment's effect on flux relative to controls, per gas."""
    return emissions.treatment_effects(chamber_emissions(spark, data_dir))


def top_emitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten chambers with the highest peak flux for each gas."""
    return emissions.top_emitters(flux_plan(spark, data_dir).slots)


def flux_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up slot fluxes per gas by site and month, with subtotals and a grand total."""
    runs = Archive(spark, data_dir)["runs"]
    return summaries.flux_rollup(flux_plan(spark, data_dir).slots, runs)


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate corrected flux by time of day for each site and gas."""
    runs = Archive(spark, data_dir)["runs"]
    return summaries.diurnal_profile(flux_plan(spark, data_dir).corrected, runs)


def approx_flux_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of corrected flux per gas, for chart scales and plausibility limits."""
    return summaries.flux_quantiles(flux_plan(spark, data_dir).corrected)


def approx_measured_minutes(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Append the archive's sketches to `usage_sketches` and estimate analyser time from that table."""
    archive = Archive(spark, data_dir)
    sketch_table = StoredTable(
        spark, f"{output_folder or scratch_path(spark)}/usage_sketches"
    )
    sketch_table.append(summaries.usage_sketches(archive["readings"], archive["runs"]))
    return summaries.measured_minutes(sketch_table.read())
