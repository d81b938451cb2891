"""Detect archived reports that were edited after they were written."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilbreath.functions.numbers import finite_or_null
from soilbreath.operators.statistics import METRICS


def audit_reports(report_rows: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Check each report's stored metrics against values recomputed from its rows, per slot and gas."""
    flux = F.col("flux")
    blank = F.col("flux_blank_avg")
    corrected = F.col("flux_corrected")
    is_inconsistent = F.abs(flux - blank - corrected) > tolerance * (
        F.abs(flux) + F.abs(blank)
    )
    stored_avg = F.min_by("flux_corrected_avg", "row_no")
    recomputed_avg = F.avg(corrected)
    is_stale = F.coalesce(
        F.abs(stored_avg - recomputed_avg) > tolerance * F.max(F.abs(corrected)),
        stored_avg.isNull() != recomputed_avg.isNull(),
    )
    return (
        report_rows.filter("cycle IS NOT NULL AND sample IS NOT NULL")
        .withColumns({metric: finite_or_null(F.col(metric)) for metric in METRICS})
        .groupBy("report_id", "cycle", "sample", "gas")
        .agg(
            F.count("*").alias("n_rows"),
            stored_avg.alias("stored_avg"),
            recomputed_avg.alias("recomputed_avg"),
            is_stale.alias("stale"),
            F.count_if(is_inconsistent).alias("n_bad_rows"),
        )
    )
