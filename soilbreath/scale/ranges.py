"""Range helpers: parallel range expansion, balanced range splits and predicate pushdown."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soilbreath.functions.times import whole_minutes_between
from soilbreath.scale.salting import BLOCK_SIZE


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Return one row per integer in [`first`, `last`], splitting long ranges across tasks."""
    chunks = df.filter(first <= last).withColumn(
        "_chunk", F.explode(F.sequence(first, last, F.lit(BLOCK_SIZE)))
    )
    start = F.col("_chunk")
    chunk_values = F.sequence(
        start, start + F.least(last - start, F.lit(BLOCK_SIZE - 1))
    )
    # An explicit partition count stops AQE from coalescing these small rows into a few partitions.
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        chunks.repartition(n_partitions)
        .withColumn(output_col, F.explode(chunk_values))
        .drop("_chunk")
    )


def build_pushdown_filter(periods: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown filter that covers at least each `run_id` from `start` to `end`.

    Periods are bucketed by the order of magnitude of their age into at most a few dozen bounding
    boxes (time range by run ID range), so one very old period doesn't widen the others' bounds.
    """
    age = whole_minutes_between(F.col("start"), periods.agg(F.max("start")).scalar())
    bucket_bounds = (
        periods.withColumn("magnitude", F.floor(F.log2(age + 1))).groupBy("magnitude")
        # Collect timestamps as strings, which can represent any year.
        .agg(
            F.min("start").cast("string"),
            F.max("end").cast("string"),
            *_min_max("run_id")
        )
    )
    predicate = F.lit(False)
    for _, start, end, min_run_id, max_run_id in bucket_bounds.collect():
        time_bounds = (F.lit(bound).cast("timestamp_ntz") for bound in (start, end))
        predicate |= F.col(column).between(*time_bounds) & F.col("run_id").between(
            min_run_id, max_run_id
        )
    return predicate


def _min_max(column: str) -> tuple[Column, Column]:
    return F.min(column), F.max(column)


def balanced_range_filters(df: DataFrame, column: str, n_ranges: int) -> list[Column]:
    """Return up to `n_ranges` disjoint filters that split all rows into similarly sized ranges."""
    probabilities = F.lit([i / n_ranges for i in range(n_ranges)])
    min_value, max_value, quantiles = df.agg(
        *_min_max(column), F.percentile_approx(column, probabilities)
    ).first()
    if min_value is None:
        return []
    # Quantile sketches use doubles and can lose precision, so use them only for the inner bounds.
    starts = sorted(
        {
            min_value,
            *(bound for bound in quantiles[1:] if min_value < bound <= max_value),
        }
    )
    return [
        F.col(column).between(a, b - 1) for a, b in pairwise([*starts, max_value + 1])
    ]
