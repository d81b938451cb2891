"""Split each chamber's flux history into constant-mean phases using binary segmentation.

A segment is split at the point that most reduces the sum of squared deviations, if the gain
exceeds the series' penalty: ln(n) times its mean squared successive difference.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilbreath.functions.numbers import all_equal, stable_avg
from soilbreath.operators.statistics import SERIES_KEY, measured_slots
from soilbreath.scale.ordering import (
    with_preceding_aggregates,
    with_previous,
    with_row_number,
)
from soilbreath.scale.salting import (
    join_lookup,
    split_by_group_size,
    with_group_aggregates,
)
from soilbreath.scale.scratch import materialize
from soilbreath.scale.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_PHASE_SLOTS = 3
# Splits with at least this fraction of the best gain count as ties; the earliest is chosen.
_TIE_RATIO = 1 - 1e-12
_SEGMENT_KEY = [*SERIES_KEY, "segment"]
_PHASE_COLUMNS = ["first_cycle", "last_cycle", "n_slots", "mean_flux"]
_PHASES_TYPE = "ARRAY<STRUCT<first_cycle: BIGINT, last_cycle: BIGINT, n_slots: BIGINT, mean_flux: DOUBLE>>"


def detect_flux_phases(slots: DataFrame, limit: int = 500_000) -> DataFrame:
    """Return one row per phase of each series, numbered in cycle order.

    Segments of up to `limit` slots are processed in a single task. Longer ones are split in
    distributed passes until each segment is final or within the limit.
    """
    values = materialize(measured_slots(slots).drop("first_datetime"))
    short_df, long_df = split_by_group_size(values, SERIES_KEY, "cycle", limit)
    initial_cols = {"segment": F.lit(0), "penalty": F.lit(None).cast("double")}
    phases = _segment_in_tasks(short_df.withColumns(initial_cols))
    if long_df is None:
        return phases
    numbered = with_row_number(
        _segment_long_series(long_df, limit), SERIES_KEY, "first_cycle", "phase_no"
    )
    return phases.unionByName(
        numbered.withColumn("phase_no", F.col("phase_no").cast("int"))
    )


def _segment_in_tasks(df: DataFrame) -> DataFrame:
    points = F.sort_array(F.collect_list(F.struct("cycle", "value")))
    find_phases_udf = F.arrow_udf(_find_phases_batch, _PHASES_TYPE)
    # The arrays are never empty; posexplode_outer avoids a second UDF call to check for that.
    return (
        df.groupBy(_SEGMENT_KEY)
        .agg(points.alias("points"), F.first("penalty").alias("penalty"))
        .withColumn(
            "phases", find_phases_udf("points.cycle", "points.value", "penalty")
        )
        .select(*SERIES_KEY, F.posexplode_outer("phases").alias("index", "phase"))
        .selectExpr(*SERIES_KEY, "index + 1 AS phase_no", "phase.*")
    )


def _find_phases_batch(
    cycles: pa.Array, values: pa.Array, penalties: pa.Array
) -> pa.Array:
    phases = [
        _segment_series(
            row_cycles.values.to_numpy(), row_values.values.to_numpy(), penalty.as_py()
        )
        for row_cycles, row_values, penalty in zip(cycles, values, penalties)
    ]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
    return pa.array(phases, pa.list_(pa.struct(zip(_PHASE_COLUMNS, types))))


def _segment_series(
    cycles: np.ndarray, values: np.ndarray, penalty: float | None
) -> list[tuple]:
    if penalty is None and len(values) > 1:
        diffs = np.diff(values)
        penalty = np.log(len(values)) * (diffs @ diffs) / len(diffs)
    phases, stack = [], [(0, len(values))]
    while stack:
        start, end = stack.pop()
        n = end - start
        # Subtract the first value so the cumulative sums of a constant segment are exactly 0.
        sums = np.cumsum(values[start:end] - values[start])
        mean = sums[-1] / n
        if n >= 2 * MIN_PHASE_SLOTS:
            n_left = np.arange(MIN_PHASE_SLOTS, n - MIN_PHASE_SLOTS + 1)
            gains = (
                (sums[n_left - 1] - n_left * mean) ** 2 * n / (n_left * (n - n_left))
            )
            if (best_gain := gains.max()) > penalty:
                split_index = start + int(
                    n_left[np.argmax(gains >= best_gain * _TIE_RATIO)]
                )
                stack += [(split_index, end), (start, split_index)]
                continue
        phases.append((cycles[start], cycles[end - 1], n, values[start] + mean))
    return phases


def _segment_long_series(values: DataFrame, limit: int) -> DataFrame:
    diff = F.col("value") - F.col("previous_value")
    penalty = F.log(F.count("*")) * F.avg(diff**2)
    initial_segments = materialize(
        with_previous(values, SERIES_KEY, "cycle", ["value"])
        .groupBy(SERIES_KEY)
        .agg(F.min("cycle").alias("segment"), penalty.alias("penalty"))
    )
    pending_df = join_lookup(values, initial_segments, SERIES_KEY, "cycle")
    phases = None
    while pending_df is not None:
        segment_stats = materialize(_find_best_splits(pending_df))
        splits = segment_stats.filter("cut IS NOT NULL").select(*_SEGMENT_KEY, "cut")
        split_df = join_lookup(pending_df, splits, _SEGMENT_KEY, "cycle").withColumn(
            "segment", F.expr("IF(cycle >= cut, cut, segment)")
        )
        short_df, pending_df = split_by_group_size(
            split_df.drop("cut"), _SEGMENT_KEY, "cycle", limit
        )
        new_phases = (
            segment_stats.filter("cut IS NULL")
            .select(*SERIES_KEY, *_PHASE_COLUMNS)
            .unionByName(_segment_in_tasks(short_df).drop("phase_no"))
        )
        phases = materialize(
            new_phases if phases is None else phases.unionByName(new_phases)
        )
    return phases


def _find_best_splits(df: DataFrame) -> DataFrame:
    """Return each segment's phase statistics and the cycle to split before (`cut`), if any."""
    n, n_left = F.col("n"), F.col("left")
    with_totals = with_group_aggregates(
        df, _SEGMENT_KEY, "cycle", n=(F.sum, F.lit(1.0)), total=(F.sum, F.col("value"))
    )
    deviation = F.col("value") - F.col("total") / n
    with_prefix_sums = with_preceding_aggregates(
        with_totals,
        _SEGMENT_KEY,
        "cycle",
        left=(F.sum, F.lit(1.0)),
        left_sum=(F.sum, deviation),
    )
    is_valid_split = n_left.between(MIN_PHASE_SLOTS, n - MIN_PHASE_SLOTS)
    gain = F.when(is_valid_split, F.col("left_sum") ** 2 * n / (n_left * (n - n_left)))
    gains = materialize(with_prefix_sums.withColumn("gain", gain))
    split_cycle = F.min(
        F.when(F.col("gain") >= F.col("best") * _TIE_RATIO, F.col("cycle"))
    )
    should_split = (F.first("best") > F.first("penalty")) & ~all_equal("value")
    with_best_gain = with_group_aggregates(
        gains, _SEGMENT_KEY, "cycle", best=(F.max, F.col("gain"))
    )
    return with_best_gain.groupBy(_SEGMENT_KEY).agg(
        F.min("cycle").alias("first_cycle"),
        F.max("cycle").alias("last_cycle"),
        F.count("*").alias("n_slots"),
        stable_avg("value").alias("mean_flux"),
        F.when(should_split, split_cycle).alias("cut"),
    )
