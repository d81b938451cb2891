"""Slot means that are robust to outliers.

The Huber mean is the value at which the clipped residuals sum to 0. It lies within one clipping
threshold of the median and is found with Newton's method, falling back to bisection when a step
leaves the current bracket.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilbreath.functions.numbers import MAD_TO_STD
from soilbreath.operators.blank import join_blank_stats
from soilbreath.operators.statistics import SLOT_GAS_KEY
from soilbreath.scale.medians import COLLECT_LIMIT, compute_robust_stats
from soilbreath.scale.salting import join_lookup
from soilbreath.scale.scratch import materialize
from soilbreath.scale.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Clipping threshold in standard deviations. Gives 95% of the mean's efficiency on Gaussian noise.
HUBER_CLIP = 1.345
_MAX_STEPS = 64
_TOLERANCE = 1e-14
_KEYS = [*SLOT_GAS_KEY, "is_blank", "blank_cycle"]


def robust_slot_means(
    fluxes: DataFrame, blank_means: DataFrame, collect_limit: int = COLLECT_LIMIT
) -> DataFrame:
    """Compute the median, robust scale and Huber mean of corrected flux per slot and gas.

    The median and mean are shift-equivariant and the scale is shift-invariant, so the blank is
    subtracted last. Slots with up to `collect_limit` values are solved in memory within a task;
    larger ones need one distributed aggregation per iteration.
    """
    values = fluxes.filter("NOT is_blank AND flux IS NOT NULL").selectExpr(
        *_KEYS, "seq AS position", "flux AS value"
    )
    small_slots, large_slots, large_values = compute_robust_stats(
        values, _KEYS, collect_limit
    )
    scale = MAD_TO_STD * F.col("mad")
    huber_udf = F.arrow_udf(_huber_mean_in_memory, "DOUBLE")
    slots = small_slots.withColumn(
        "mean", huber_udf("values", "median", HUBER_CLIP * scale)
    ).drop("values")
    if large_slots is not None:
        large_means = _huber_mean_distributed(
            large_slots.withColumn("clip", HUBER_CLIP * scale), large_values
        )
        slots = slots.unionByName(large_means.select(slots.columns))

    blank_flux = F.col("flux_blank_avg")
    return (
        join_blank_stats(materialize(slots), materialize(blank_means))
        .filter(blank_flux.isNotNull())
        .select(
            *SLOT_GAS_KEY,
            "n_values",
            (F.col("median") - blank_flux).alias("flux_median"),
            scale.alias("flux_scale"),
            (F.col("mean") - blank_flux).alias("robust_avg"),
        )
    )


def _huber_mean_in_memory(
    values: pa.Array, medians: pa.Array, clips: pa.Array
) -> pa.Array:
    x = values.flatten().to_numpy()
    mean = medians.to_numpy()
    clip = clips.to_numpy()
    slot_index = np.repeat(np.arange(len(mean)), values.value_lengths().to_numpy())
    low = mean - clip
    high = mean + clip
    threshold = clip[slot_index]
    for _ in range(_MAX_STEPS):
        residual = x - mean[slot_index]
        clipped_sum = np.bincount(slot_index, np.clip(residual, -threshold, threshold))
        step = clipped_sum / np.bincount(
            slot_index, np.abs(residual) <= threshold
        ).clip(min=1)
        low = np.where(clipped_sum > 0, mean, low)
        high = np.where(clipped_sum < 0, mean, high)
        converged = np.abs(step) <= _TOLERANCE * (clip + np.abs(mean))
        in_bracket = (mean + step > low) & (mean + step < high)
        mean = np.where(
            converged, mean, np.where(in_bracket, mean + step, (low + high) / 2)
        )
        if converged.all():
            break
    return pa.array(mean)


def _huber_mean_distributed(slots: DataFrame, values: DataFrame) -> DataFrame:
    mean = F.col("mean")
    clip = F.col("clip")
    step = F.col("step")
    residual = F.col("value") - mean
    clipped_sum = F.sum(F.greatest(-clip, F.least(clip, residual)))
    n_unclipped = F.greatest(F.count_if(F.abs(residual) <= clip), F.lit(1))
    low = F.when(step > 0, mean).otherwise(F.col("low"))
    high = F.when(step < 0, mean).otherwise(F.col("high"))
    in_bracket = (mean + step > low) & (mean + step < high)
    next_mean = (
        F.when(step.isNull(), mean)
        .when(in_bracket, mean + step)
        .otherwise((low + high) / 2)
    )

    slots = slots.withColumn("mean", F.col("median"))
    slots = slots.withColumns({"low": mean - clip, "high": mean + clip})
    for _ in range(_MAX_STEPS):
        slots = materialize(slots)
        steps = materialize(
            join_lookup(values, slots, _KEYS, "position")
            .groupBy(*_KEYS, mean, clip)
            .agg((clipped_sum / n_unclipped).alias("step"))
            .filter(F.abs(step) > _TOLERANCE * (clip + F.abs(mean)))
            .select(*_KEYS, "step")
        )
        if steps.isEmpty():
            break
        slots = (
            slots.join(steps, _KEYS, "left")
            .withColumns({"mean": next_mean, "low": low, "high": high})
            .drop("step")
        )
    return slots
