"""Queries on the archive's analyser logs, from layout detection to report metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soilbreath.functions.text import parse_number
from soilbreath.operators.layout import detect_separators
from soilbreath.operators.reports import REPORTED_COLUMNS
from soilbreath.plans import LogPlan
from soilbreath.queries.inputs import log_flux_plan, log_plan
from soilbreath.scale.scratch import scratch_path
from soilbreath.sources.archive import Archive


def log_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's separator and header line, or the reason detection failed."""
    return LogPlan(Archive(spark, data_dir)["log_lines"]).layouts


def log_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's separator, or null if it has too few tabs and commas to detect one."""
    lines = Archive(spark, data_dir)["log_lines"]
    return (
        lines.select("run_id")
        .distinct()
        .join(detect_separators(lines), "run_id", "left")
    )


def log_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preamble length of each log that has a header."""
    return LogPlan(Archive(spark, data_dir)["log_lines"]).headers.select(
        "run_id", "header_row"
    )


def resolve_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data row's timestamp using a single format that matches its whole log."""
    return LogPlan(Archive(spark, data_dir)["log_lines"]).timestamps


def channel_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gas and unit for each column name found in the catalogue."""
    return log_plan(spark, data_dir).channels


def coerce_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each gas cell as a number in its column's unit; non-numeric cells become null."""
    value = parse_number(F.col("cell")).alias("value")
    cells = log_plan(spark, data_dir).gas_cells
    return cells.select("run_id", "line_no", "column_no", "gas", value)


def log_flux_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all six report metrics for each accepted log, per distinct timestamp and gas."""
    return log_flux_plan(spark, data_dir).reported.select(REPORTED_COLUMNS)
