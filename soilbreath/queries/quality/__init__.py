"""Data quality queries on the archive's logs, feed and reports."""

from pyspark.sql import DataFrame, SparkSession

from soilbreath.plans import LogPlan
from soilbreath.quality import feed, logs, recovery, reports, slots
from soilbreath.queries.inputs import feed_plan, flux_plan, log_plan, report_rows
from soilbreath.sources.archive import Archive


def profile_gas_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numeric cells and cells coerced to null, per log and gas column."""
    return logs.profile_gas_cells(log_plan(spark, data_dir).gas_cells)


def ambiguous_date_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logs whose dates parse as both day-first and month-first."""
    return logs.ambiguous_date_logs(
        LogPlan(Archive(spark, data_dir)["log_lines"]).format_trials
    )


def dropped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names that processing ignores, with close matches to known gas names."""
    catalogue = Archive(spark, data_dir)["gas_headers"]
    return logs.dropped_columns(log_plan(spark, data_dir).headers, catalogue)


def recover_rejected_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover concentrations from rejected logs using lenient parsing."""
    archive = Archive(spark, data_dir)
    plan = log_plan(spark, data_dir)
    return recovery.recover_rejected_logs(plan, archive["runs"], archive["gas_headers"])


def audit_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each archived report's stored metrics against values recomputed from its rows."""
    return reports.audit_reports(report_rows(spark, data_dir))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery and clock faults for each run."""
    return feed.feed_health(Archive(spark, data_dir)["readings"])


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs with overlapping time ranges on the same analyser."""
    archive = Archive(spark, data_dir)
    return feed.overlapping_runs(archive["readings"], archive["runs"])


def stuck_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a gas channel repeats exactly the same value."""
    return feed.stuck_channels(Archive(spark, data_dir)["readings"])


def noy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check how well each run's NOY-NO channel agrees with NOY minus NO."""
    return feed.noy_closure(Archive(spark, data_dir)["readings"])


def schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each planned slot as `measured`, `missing` or `all_settling`."""
    plan = feed_plan(spark, data_dir)
    return slots.schedule_coverage(plan.run_facts, plan.marked)


def missing_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles whose fluxes can't be corrected because the blank is missing."""
    return slots.missing_blanks(flux_plan(spark, data_dir).slots)


def spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find settled readings that are outliers within their slot."""
    return slots.spike_readings(flux_plan(spark, data_dir).store_readings().fluxes)
