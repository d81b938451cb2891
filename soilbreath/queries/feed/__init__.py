"""Queries for each step from the archive's feed readings to blank-corrected results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soilbreath.jobs.slots import SlotStore
from soilbreath.operators import charts, clock, feed, reports
from soilbreath.operators.statistics import SLOT_COLUMNS, SLOT_GAS_KEY, SLOT_METRICS
from soilbreath.plans.feed import flux_columns, molar_concentrations
from soilbreath.queries import sql_definition
from soilbreath.queries.inputs import feed_plan, flux_plan
from soilbreath.queries.settings import merge_run_settings
from soilbreath.scale.scratch import scratch_path
from soilbreath.sources.archive import Archive

READING_COLUMNS = ["run_id", "seq", "datetime"]
FLUX_COLUMNS = [*READING_COLUMNS, "cycle", "sample", "gas", "flux"]
CORRECTED_COLUMNS = [*FLUX_COLUMNS, "flux_blank_avg", "flux_corrected"]

MERGED_LATE_SLOTS_SQL = f"""
WITH punctual AS (
    SELECT * FROM readings WHERE datetime IS NULL OR received_at <= datetime + INTERVAL 1 HOUR
), first_table AS (
    WITH readings AS (SELECT * FROM punctual) SELECT * FROM ({sql_definition("slot_statistics")})
)
SELECT merged.*, first_table.n_rows AS n_rows_before
FROM ({sql_definition("slot_statistics")}) merged
LEFT JOIN first_table USING (run_id, cycle, sample, gas)
"""


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between consecutive readings in each run."""
    return clock.reading_gaps(
        feed.deduplicate_readings(Archive(spark, data_dir)["readings"])
    )


def gap_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of each run's reading gaps and flag whether its clock is plausible."""
    return clock.gap_spread(reading_gaps(spark, data_dir))


def molar_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one concentration (mol/L) per reading and gas measured by its run."""
    return molar_concentrations(Archive(spark, data_dir)["readings"])


def label_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label timestamped readings with elapsed minutes, cycle and sample from their run's schedule."""
    labelled = feed_plan(spark, data_dir).labelled
    return labelled.select(*READING_COLUMNS, "elapsed_minutes", "cycle", "sample")


def slot_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled reading with its slot's earliest timestamp and a `settled` flag."""
    marked = feed_plan(spark, data_dir).marked
    return marked.select(*READING_COLUMNS, "cycle", "sample", "slot_start", "settled")


def discard_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings taken after the settling period, with their slot's start time."""
    return feed_plan(spark, data_dir).settled.select(
        *READING_COLUMNS, "cycle", "sample", "slot_start"
    )


def gas_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uncorrected flux for each settled reading and gas."""
    return flux_plan(spark, data_dir).fluxes.select(FLUX_COLUMNS)


def split_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flux with an `is_blank` flag and the cycle whose blank applies to it."""
    return flux_plan(spark, data_dir).fluxes.select(
        *FLUX_COLUMNS, "is_blank", "blank_cycle"
    )


def blank_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's baseline flux per gas from its blank chamber or blank cycle."""
    return flux_plan(spark, data_dir).blank_means


def blank_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the blank mean from each non-blank flux, for runs in either blank mode."""
    return flux_plan(spark, data_dir).corrected.select(CORRECTED_COLUMNS)


def slot_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main result: corrected mean, standard deviation and standard error per slot and gas."""
    return flux_plan(spark, data_dir).slot_statistics


def reading_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corrected flux with its slot's mean, standard deviation and standard error."""
    return flux_plan(spark, data_dir).metrics.select(*CORRECTED_COLUMNS, *SLOT_METRICS)


def unpivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all six metrics into a long-format table whose schema doesn't depend on the gases."""
    return reports.unpivot_metrics(flux_plan(spark, data_dir).metrics)


def wide_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run and distinct timestamp, with a column for each gas and metric."""
    flux_cols = flux_columns(Archive(spark, data_dir)["gas_masses"])
    return reports.wide_report(flux_plan(spark, data_dir).shown, flux_cols)


def order_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to each run's settled readings, ordered by cycle, sample and time."""
    settled = feed_plan(spark, data_dir).settled.select(
        *READING_COLUMNS, "cycle", "sample"
    )
    return reports.with_report_row_number(settled)


def downsample_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each chamber's corrected fluxes to at most 200 points, preserving extremes."""
    return charts.downsample_points(flux_plan(spark, data_dir).corrected)


def reprocess_changed_runs(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Store slot statistics, then reprocess only the runs whose config files change their settings."""
    archive = Archive(spark, data_dir)
    folder = output_folder or scratch_path(spark)
    store = SlotStore(folder, archive["gas_masses"])
    if not store.exists():
        store.build(archive["readings"], archive["runs"])
    settings = merge_run_settings(spark, data_dir, folder, n_batches=1)
    return store.apply_settings(archive["readings"], settings)


def merge_late_readings(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Store slot statistics for on-time readings, merge late arrivals and add the pre-merge row counts."""
    archive = Archive(spark, data_dir)
    readings = archive["readings"]
    is_late = feed.is_late()
    store = SlotStore(output_folder or scratch_path(spark), archive["gas_masses"])
    stats_before = store.build(readings.filter(~is_late), archive["runs"])
    stats_after = store.merge_readings(
        readings.filter(~is_late), readings.filter(is_late)
    )
    counts_before = stats_before.select(
        *SLOT_GAS_KEY, F.col("n_rows").alias("n_rows_before")
    )
    return stats_after.select(SLOT_COLUMNS).join(counts_before, SLOT_GAS_KEY, "left")
