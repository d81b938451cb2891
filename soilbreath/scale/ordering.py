"""Two-level ordered windows: computed within blocks of positions, then across block summaries.

The results match a single window over the whole group, but each task sorts only one block, or
one or two rows per block. Positions must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soilbreath.scale.salting import (
    MAX_BLOCK_ROWS,
    AggregateSpec,
    block_index,
    repartition_by_input_size,
)

_BLOCK = "_block"


def deduplicate_in_blocks(
    df: DataFrame, keys: Sequence[str], position: str
) -> DataFrame:
    """Deduplicate on `keys` and `position`, leaving small partitions keyed by group and block.

    `with_previous` then needs no extra shuffle, even after the rows are exploded into finer groups.
    """
    block_sizes = df.groupBy(*keys, block_index(position)).agg(
        F.count("*").alias("_size")
    )
    if not block_sizes.filter(F.col("_size") > MAX_BLOCK_ROWS).isEmpty():
        df = df.dropDuplicates([*keys, position])
    partitioned_df = repartition_by_input_size(
        df.withColumn(_BLOCK, block_index(position)), [*keys, _BLOCK]
    )
    return partitioned_df.dropDuplicates([*keys, _BLOCK, position])


def with_previous(
    df: DataFrame, keys: Sequence[str], position: str, columns: Sequence[str]
) -> DataFrame:
    """Add `previous_<column>`, like `lag`. Positions must be unique within a group."""
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(position)
    group_window = Window.partitionBy(*keys).orderBy(position)
    blocked_df = (
        df if _BLOCK in df.columns else df.withColumn(_BLOCK, block_index(position))
    )
    flagged_df = blocked_df.withColumns(
        {
            **{f"previous_{name}": F.lag(name).over(block_window) for name in columns},
            "_opens": F.lag(position).over(block_window).isNull(),
            "_closes": F.lead(position).over(block_window).isNull(),
        }
    )
    block_first_rows = (
        flagged_df.filter("_opens OR _closes")
        .withColumns(
            {f"previous_{name}": F.lag(name).over(group_window) for name in columns}
        )
        .filter("_opens")
    )
    return (
        flagged_df.filter("NOT _opens")
        .unionByName(block_first_rows)
        .drop(_BLOCK, "_opens", "_closes")
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: Column | str,
    tiebreakers: Sequence[Column | str] = (),
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add running aggregates that exclude the current row; they are null on a group's first row.

    `tiebreakers` orders rows that share a position. The input is read twice.
    """
    blocked_df = df.withColumns(
        {
            _BLOCK: block_index(position),
            **{name: value for name, (_, value) in aggregates.items()},
        }
    )
    agg_exprs = {
        name: agg_func(F.col(name)) for name, (agg_func, _) in aggregates.items()
    }

    def aggregate_preceding(window):
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: expr.over(frame) for name, expr in agg_exprs.items()}

    # Prepend a synthetic row to each block that carries the aggregates of all preceding blocks.
    carry_rows = (
        blocked_df.groupBy(*keys, _BLOCK)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .withColumns(aggregate_preceding(Window.partitionBy(*keys).orderBy(_BLOCK)))
        .withColumn("_real", F.lit(False))
    )
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(
        "_real", position, *tiebreakers
    )
    return (
        blocked_df.withColumn("_real", F.lit(True))
        .unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(aggregate_preceding(block_window))
        .filter("_real")
        .drop(_BLOCK, "_real")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], position: str, output_col: str = "row_no"
) -> DataFrame:
    """Add a 1-based row number per group, as a long. Positions must be unique within a group."""
    counted_df = with_preceding_aggregates(
        df, keys, position, **{output_col: (F.sum, F.lit(1).cast("long"))}
    )
    return counted_df.withColumn(output_col, F.coalesce(output_col, F.lit(0)) + 1)


def with_neighbours(
    df: DataFrame, keys: Sequence[str], position: str, value: Column
) -> DataFrame:
    """Add `before` and `after`: the nearest preceding and following rows with a non-null value.

    Each is a struct of that row's `position` and `value`, or null. There is no distance limit.
    """
    position_col = F.col(position)
    candidate = F.when(
        value.isNotNull(),
        F.struct(position_col.alias("position"), value.alias("value")),
    )
    with_before_df = with_preceding_aggregates(
        df, keys, position_col, before=(F.max, candidate)
    )
    return with_preceding_aggregates(
        with_before_df, keys, -position_col, after=(F.min, candidate)
    )


def overlapping_blocks(df: DataFrame, position: Column, lookback: int) -> DataFrame:
    """Add `block`, and replicate each row to later blocks within `lookback`, flagged as `lent`.

    A window that looks back at most `lookback` positions can then run on each block independently.
    """
    source_block = block_index(position)
    target_block = F.explode(F.sequence(source_block, block_index(position + lookback)))
    return df.withColumn("block", target_block).withColumn(
        "lent", F.col("block") != source_block
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    position: Column | str,
    is_contiguous: Callable[[Column, Column], Column],
) -> DataFrame:
    """Merge contiguous intervals, given as rows of `start`, `end` and `n`, and sum their `n`.

    `is_contiguous(end, start)` checks whether an interval beginning at `start` extends one ending
    at `end`. `position` must increase with `start`. The input is read four times.
    """
    start = F.col("start")
    max_end_df = with_preceding_aggregates(
        intervals, keys, position, [start], _reached=(F.max, F.col("end"))
    )
    is_new_interval = F.col("_reached").isNull() | ~is_contiguous(
        F.col("_reached"), start
    )
    labelled_df = with_preceding_aggregates(
        max_end_df.withColumn("_opening", F.when(is_new_interval, start)),
        keys,
        position,
        [start, F.col("_opening").asc_nulls_last()],
        _leader=(F.max, F.col("_opening")),
    )
    return labelled_df.groupBy(
        *keys, F.coalesce("_opening", "_leader").alias("start")
    ).agg(F.max("end").alias("end"), F.sum("n").alias("n"))
