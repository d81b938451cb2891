"""Build report chart data: raw points, mean points and error bars for each gas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilbreath.functions.numbers import finite_or_null, quotient
from soilbreath.functions.times import micros_between
from soilbreath.operators.statistics import SERIES_KEY
from soilbreath.scale.salting import join_lookup
from soilbreath.scale.scratch import materialize


def tidy_report(report_rows: DataFrame) -> DataFrame:
    """Select each report row's corrected flux as `raw`, with its slot's `avg` and `sem`.

    NaN and infinite values can't be plotted and are replaced with null.
    """
    return report_rows.select(
        "report_id",
        "row_no",
        "cycle",
        "gas",
        finite_or_null(F.col("flux_corrected")).alias("raw"),
        finite_or_null(F.col("flux_corrected_avg")).alias("avg"),
        finite_or_null(F.col("flux_corrected_sem")).alias("sem"),
    )


def raw_points(tidy_df: DataFrame) -> DataFrame:
    """Return one point per non-null corrected flux, with its cycle as `x`."""
    return tidy_df.filter("raw IS NOT NULL").select(
        "report_id",
        "gas",
        "row_no",
        F.lit(1).cast("long").alias("n_points"),
        F.col("cycle").cast("double").alias("x"),
        F.col("raw").alias("y"),
    )


def error_bars(tidy_df: DataFrame) -> DataFrame:
    """Return one point and error bar per distinct slot mean, merging cycles with equal means."""
    return (
        tidy_df.filter("avg IS NOT NULL")
        .groupBy("report_id", "gas", F.col("avg").alias("y"))
        .agg(
            F.min("row_no").alias("row_no"),
            F.count("*").alias("n_points"),
            F.avg("cycle").alias("x"),
            F.avg("sem").alias("yerr"),
        )
        .withColumns(
            {"y_low": F.col("y") - F.col("yerr"), "y_high": F.col("y") + F.col("yerr")}
        )
    )


def chart_layers(tidy_df: DataFrame) -> DataFrame:
    """Union the 'raw' and 'mean' layers of every chart into one DataFrame."""
    raw = raw_points(tidy_df).withColumn("layer", F.lit("raw"))
    means = error_bars(tidy_df).withColumn("layer", F.lit("mean"))
    return raw.unionByName(means, allowMissingColumns=True).select(
        "report_id",
        "gas",
        "layer",
        "row_no",
        "n_points",
        "x",
        "y",
        "yerr",
        "y_low",
        "y_high",
    )


def downsample_points(corrected_fluxes: DataFrame, n_buckets: int = 100) -> DataFrame:
    """Downsample each chamber's series to the min and max points of equal-width time buckets.

    Unlike averaging, this preserves peaks and troughs.
    """
    time = F.col("datetime")
    flux = F.col("flux_corrected")
    point_columns = ["seq", "cycle", "datetime", "flux_corrected"]
    points = corrected_fluxes.filter(flux.isNotNull()).select(
        *SERIES_KEY, *point_columns
    )
    bounds = points.groupBy(SERIES_KEY).agg(
        F.min(time).alias("start"), F.max(time).alias("end")
    )
    with_bounds = join_lookup(points, materialize(bounds), SERIES_KEY, "seq")

    offset = micros_between(F.col("start"), time).cast("decimal(20, 0)")
    duration = F.greatest(micros_between(F.col("start"), F.col("end")), F.lit(1))
    bucket = F.least(quotient(offset * n_buckets, duration), F.lit(n_buckets - 1)).cast(
        "int"
    )

    def min_point_by(value):
        return F.min(
            F.struct(value.alias("value"), F.struct(*point_columns).alias("point"))
        )["point"]

    return (
        with_bounds.groupBy(*SERIES_KEY, bucket.alias("bucket_no"))
        .agg(
            F.array_distinct(F.array(min_point_by(flux), min_point_by(-flux))).alias(
                "extremes"
            )
        )
        .select(*SERIES_KEY, "bucket_no", F.inline("extremes"))
    )
