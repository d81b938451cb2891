"""Exact medians of groups of any size.

Spark's `median` holds a whole group in one buffer. Here only groups within a size limit are collected
into arrays; larger groups are narrowed to their middle values by iterative distributed selection.

Inputs must have the key columns, an integer `position` used for salting, and a finite `value`.
"""

import functools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soilbreath.functions.numbers import evaluate_once, quotient
from soilbreath.scale.salting import join_lookup, split_by_group_size
from soilbreath.scale.scratch import materialize

COLLECT_LIMIT = 200_000
_PIVOT_QUANTILES = [step / 32 for step in range(1, 32)]


def exact_medians(
    df: DataFrame, keys: Sequence[str], collect_limit: int = COLLECT_LIMIT
) -> DataFrame:
    """Compute each group's exact `median`, averaging the two middle values for an even count."""
    small_rows, large_rows = split_by_group_size(df, keys, "position", collect_limit)
    small_medians = _collect_sorted_values(small_rows, keys).select(
        *keys, _sorted_array_median(F.col("values")).alias("median")
    )
    return (
        small_medians
        if large_rows is None
        else small_medians.unionByName(
            _large_group_medians(large_rows, keys, collect_limit)
        )
    )


class RobustStats(NamedTuple):
    """Per-group `n_values`, `lowest`, `highest`, `median` and `mad` (median absolute deviation).

    `small` groups also include their sorted `values`. If there are `large` groups, `large_rows` holds
    their input rows for further passes.
    """

    small: DataFrame
    large: DataFrame | None = None
    large_rows: DataFrame | None = None

    @property
    def all(self) -> DataFrame:
        """Statistics for both small and large groups, without the `values` column."""
        small_stats = self.small.drop("values")
        return (
            small_stats if self.large is None else small_stats.unionByName(self.large)
        )


def compute_robust_stats(
    df: DataFrame, keys: Sequence[str], collect_limit: int = COLLECT_LIMIT
) -> RobustStats:
    """Compute each group's median and MAD, which are robust to outliers, plus its count, min and max."""
    small_rows, large_rows = split_by_group_size(df, keys, "position", collect_limit)
    values = F.col("values")

    def compute_mad(median: Column) -> Column:
        return evaluate_once(
            F.sort_array(F.transform(values, lambda v: F.abs(v - median))),
            _sorted_array_median,
        )

    small_stats = _collect_sorted_values(small_rows, keys).withColumns(
        {
            "n_values": F.size(values).cast("long"),
            "lowest": values[0],
            "highest": F.element_at(values, -1),
            "median": _sorted_array_median(values),
            "mad": evaluate_once(_sorted_array_median(values), compute_mad),
        }
    )
    if large_rows is None:
        return RobustStats(small_stats)

    medians = materialize(_large_group_medians(large_rows, keys, collect_limit))
    deviations = join_lookup(large_rows, medians, keys, "position").select(
        *keys, "position", F.abs(F.col("value") - F.col("median")).alias("value")
    )
    mads = _large_group_medians(deviations, keys, collect_limit).withColumnRenamed(
        "median", "mad"
    )
    summary_stats = large_rows.groupBy(*keys).agg(
        F.count("*").alias("n_values"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    return RobustStats(
        small_stats,
        summary_stats.join(medians, list(keys)).join(mads, list(keys)),
        large_rows,
    )


def _collect_sorted_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list("value")).alias("values"))


def _sorted_array_median(values: Column) -> Column:
    return _mean_at(
        values, quotient(F.size(values) - 1, 2), quotient(F.size(values), 2)
    )


def _mean_at(values: Column, low_index: Column, high_index: Column) -> Column:
    return (values[low_index.cast("int")] + values[high_index.cast("int")]) / 2


def _large_group_medians(
    df: DataFrame | None, keys: Sequence[str], collect_limit: int
) -> DataFrame:
    """Find medians by repeatedly bucketing values and keeping the bucket with the two middle ranks."""
    n = F.count("*")
    ranks = df.groupBy(*keys).agg(
        quotient(n - 1, 2).alias("low"), quotient(n, 2).alias("high")
    )
    median_dfs = []
    while df is not None:
        median_buckets = materialize(_find_median_buckets(df, ranks, keys))
        median = (F.col("low_zone_max") + F.col("high_zone_min")) / 2
        median_dfs.append(
            median_buckets.filter("decided").select(*keys, median.alias("median"))
        )

        # Both ranks fall in the same bucket here, so `high_zone_min` and `low_zone_max` are its bounds.
        unresolved_groups = median_buckets.filter("NOT decided")
        ranks = unresolved_groups.select(*keys, "low", "high")
        candidate_rows = join_lookup(df, unresolved_groups, keys, "position").filter(
            "value BETWEEN high_zone_min AND low_zone_max"
        )
        small_rows, df = split_by_group_size(
            candidate_rows.select(df.columns), keys, "position", collect_limit
        )
        median = _mean_at(F.col("values"), F.col("low"), F.col("high"))
        collected_groups = _collect_sorted_values(small_rows, keys).join(
            ranks, list(keys)
        )
        median_dfs.append(collected_groups.select(*keys, median.alias("median")))
    return functools.reduce(DataFrame.unionByName, median_dfs)


def _find_median_buckets(
    df: DataFrame, ranks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # The pivots are approximate but the counts are exact. Each pivot gets its own bucket, so the
    # search makes progress even with heavily duplicated values.
    quantiles = F.percentile_approx("value", _PIVOT_QUANTILES, accuracy=200)
    pivots = materialize(df.groupBy(*keys).agg(quantiles.alias("cuts")))
    pivot_comparisons = [
        f"int(cuts[{i}] < value) + int(cuts[{i}] <= value)"
        for i in range(len(_PIVOT_QUANTILES))
    ]
    bucket_index = F.expr(" + ".join(pivot_comparisons))
    cumulative_count = F.sum("n").over(Window.partitionBy(*keys).orderBy("zone"))
    bucket_stats = (
        join_lookup(df, pivots, keys, "position")
        .groupBy(*keys, bucket_index.alias("zone"))
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        .withColumn("below", cumulative_count - F.col("n"))
    )

    def get_bucket_value(rank_col: str, value: Column) -> Column:
        contains_rank = (F.col(rank_col) - F.col("below")).between(0, F.col("n") - 1)
        return F.max(F.when(contains_rank, value))

    return (
        bucket_stats.join(ranks, list(keys))
        .groupBy(*keys)
        .agg(
            get_bucket_value("low", F.col("max")).alias("low_zone_max"),
            get_bucket_value("high", F.col("min")).alias("high_zone_min"),
            get_bucket_value("low", F.col("low") - F.col("below")).alias("low"),
            get_bucket_value("high", F.col("high") - F.col("below")).alias("high"),
        )
        .withColumn("decided", F.col("low_zone_max") <= F.col("high_zone_min"))
    )
