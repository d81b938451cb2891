"""Queries that derive chart data from the archive's reports."""

from pyspark.sql import DataFrame, SparkSession

from soilbreath.operators import charts
from soilbreath.queries.inputs import report_rows


def tidy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected flux, slot mean and standard error per report row and gas."""
    return charts.tidy_report(report_rows(spark, data_dir))


def error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an error bar of plus or minus one standard error for each distinct slot mean."""
    return charts.error_bars(tidy_report(spark, data_dir))


def mean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a chart point for each distinct slot mean, positioned at the mean of its cycles."""
    return error_bars(spark, data_dir).select("report_id", "gas", "row_no", "x", "y")
