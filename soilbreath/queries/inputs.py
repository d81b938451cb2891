"""Shared query inputs and plans, built from an archive folder."""

from pyspark.sql import DataFrame, SparkSession

from soilbreath.analysis.emissions import cumulative_emissions, join_chamber_metadata
from soilbreath.plans import FeedPlan, FluxPlan, LogPlan, read_report_lines
from soilbreath.sources.archive import Archive


def log_plan(spark: SparkSession, data_dir: str) -> LogPlan:
    """Build the plan for the archive's logs."""
    archive = Archive(spark, data_dir)
    return LogPlan(archive["log_lines"], archive["gas_headers"])


def log_flux_plan(spark: SparkSession, data_dir: str) -> FluxPlan:
    """Build the flux plan for the archive's logs."""
    archive = Archive(spark, data_dir)
    return log_plan(spark, data_dir).flux(archive["runs"], archive["gas_masses"])


def feed_plan(spark: SparkSession, data_dir: str) -> FeedPlan:
    """Build the plan for the archive's feed readings."""
    archive = Archive(spark, data_dir)
    return FeedPlan.of(archive["readings"], archive["runs"])


def flux_plan(spark: SparkSession, data_dir: str) -> FluxPlan:
    """Build the flux plan for the archive's feed readings."""
    return feed_plan(spark, data_dir).flux(Archive(spark, data_dir)["gas_masses"])


def chamber_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed run's emissions per chamber and gas, joined with the chamber's soil metadata."""
    archive = Archive(spark, data_dir)
    emissions = cumulative_emissions(flux_plan(spark, data_dir).slots)
    return join_chamber_metadata(emissions, archive["runs"], archive["chambers"])


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archive's reports into one row per line and gas."""
    return read_report_lines(Archive(spark, data_dir)["report_lines"])
