"""Impute missing slot fluxes to complete each chamber's series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soilbreath.functions.numbers import stable_avg, steady_std
from soilbreath.models.linear import fit_regression
from soilbreath.operators.statistics import SERIES_KEY, measured_slots
from soilbreath.scale.ordering import with_neighbours, with_previous
from soilbreath.scale.ranges import explode_range
from soilbreath.scale.scratch import materialize


def fill_flux_gaps(slots: DataFrame) -> DataFrame:
    """Return the `observed`, `estimate` and `filled` values for every cycle of each series.

    Each estimate is the series' leave-one-out mean, adjusted toward the nearest observed
    neighbours. The adjustment depends on the smoothness of the rest of the series and is fitted
    on all observed values. A row's own value is excluded from all its features.
    """
    observed = materialize(
        measured_slots(slots)
        .filter("cycle >= 1")
        .selectExpr(*SERIES_KEY, "cycle", "value AS observed")
    )
    series_stats = materialize(_describe_series(observed))
    cycles = explode_range(
        series_stats, F.col("first_cycle"), F.col("last_cycle"), "cycle"
    )
    grid = materialize(cycles.join(observed, [*SERIES_KEY, "cycle"], "left"))

    features = _feature_columns()
    features_df = materialize(
        _with_leave_one_out_stats(
            with_neighbours(grid, SERIES_KEY, "cycle", F.col("observed"))
        )
        .withColumns(features)
        .select(*SERIES_KEY, "cycle", "observed", "std", "others_mean", *features)
    )
    # Scale by each series' standard deviation so low- and high-flux series carry equal weight.
    train_df = features_df.filter("observed IS NOT NULL AND std > 0").select(
        ((F.col("observed") - F.col("others_mean")) / F.col("std")).alias("label"),
        *[(F.col(name) / F.col("std")).alias(name) for name in features],
    )
    model = fit_regression(train_df, list(features), penalty=1e-3)
    return (
        features_df.withColumn("estimate", F.col("others_mean") + model.prediction())
        .withColumn("filled", F.coalesce("observed", "estimate"))
        .select(*SERIES_KEY, "cycle", "observed", "estimate", "filled")
    )


def _describe_series(observed: DataFrame) -> DataFrame:
    return (
        with_previous(observed, SERIES_KEY, "cycle", ["observed"])
        .groupBy(SERIES_KEY)
        .agg(
            F.count("*").alias("n"),
            F.min("cycle").alias("first_cycle"),
            F.max("cycle").alias("last_cycle"),
            stable_avg("observed").alias("mean"),
            steady_std("observed").alias("std"),
            F.sum((F.col("observed") - F.col("previous_observed")) ** 2).alias(
                "squared_steps"
            ),
        )
        .filter("n >= 3")
    )


def _with_leave_one_out_stats(df: DataFrame) -> DataFrame:
    """Add the series' leave-one-out mean and `smoothness`, from 0 (noise) to 1 (smooth)."""

    def squared_diff(left_col: str, right_col: str) -> Column:
        return _zero_if_null((F.col(left_col) - F.col(right_col)) ** 2)

    n = F.col("n")
    deviation = _zero_if_null(F.col("observed") - F.col("mean"))
    squared_deviations = F.col("std") ** 2 * (n - 1) - deviation**2 * n / (n - 1)
    squared_diffs = (
        F.col("squared_steps")
        - squared_diff("observed", "before.value")
        - squared_diff("observed", "after.value")
        + F.col("observed").isNotNull().cast("int")
        * squared_diff("before.value", "after.value")
    )
    smoothness = _zero_if_null(1 - F.try_divide(squared_diffs, 2 * squared_deviations))
    return df.withColumns(
        {
            "others_mean": F.col("mean") - deviation / (n - 1),
            "smoothness": F.greatest(F.lit(0.0), F.least(F.lit(1.0), smoothness)),
        }
    )


def _feature_columns() -> dict[str, Column]:
    before, after = F.col("before"), F.col("after")
    fraction = (F.col("cycle") - before["position"]) / (
        after["position"] - before["position"]
    )
    estimates = {
        "between": before["value"] + (after["value"] - before["value"]) * fraction,
        "at_start": F.when(before.isNull(), after["value"]),
        "at_end": F.when(after.isNull(), before["value"]),
    }
    features = {}
    for name, estimate in estimates.items():
        features[name] = _zero_if_null(estimate - F.col("others_mean"))
        features[f"{name}_if_smooth"] = features[name] * F.col("smoothness")
    return features


def _zero_if_null(value: Column) -> Column:
    return F.coalesce(value, F.lit(0.0))
