"""Fit the time constant at which readings settle after a chamber switch.

The model is value = a + b * exp(-t / tau), with a and b free in each slot and one tau per run and
gas. For a given tau the slots are independent linear fits, and their total residual sum of squares
(RSS) is a very smooth function of ln(tau). Tasks evaluate it at fixed Chebyshev nodes, Spark sums
the partial results, and the interpolating polynomial is minimized. A run is never collected into
one task, and a slot only after a size check. Larger slots are fitted from mergeable sums.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.polynomial import chebyshev
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilbreath.functions.numbers import quotient, stable_avg
from soilbreath.functions.times import minutes_between
from soilbreath.operators.feed import GAS_COLUMNS, unpivot_gas_values
from soilbreath.operators.schedule import SLOT_KEY
from soilbreath.scale.salting import (
    BLOCK_SIZE,
    join_lookup,
    repartition_by_input_size,
    split_by_group_size,
    with_group_aggregates,
)
from soilbreath.scale.scratch import materialize
from soilbreath.scale.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

TAU_RANGE = (0.1, 10.0)
MIN_TIME_POINTS = 4
TIME_CONSTANTS_TO_SETTLE = 3
_CHEBYSHEV_NODES = chebyshev.chebpts2(48)
_CHANNEL_KEY = ["run_id", "gas"]
_SLOT_KEY = [*_CHANNEL_KEY, "cycle", "sample"]
_CYCLES_PER_BUCKET = 64


def settling_time_constants(readings: DataFrame, limit: int = BLOCK_SIZE) -> DataFrame:
    """Return the best `tau_minutes`, its `rss` and `suggested_discard` (minutes) per run and gas.

    At most `limit` points of a slot are collected into an array.
    """
    small, large = split_by_group_size(
        materialize(_slot_readings(readings)), SLOT_KEY, "seq", limit
    )
    # Repartition before unpivoting, so each reading is shuffled as one row rather than one per gas.
    curves = materialize(
        _as_curves(
            _aggregate_slot_points(
                repartition_by_input_size(small, ["run_id", "stretch"])
            )
        )
    )
    partial_rss = curves.select(*_CHANNEL_KEY, "points").mapInArrow(
        _rss_at_nodes, "run_id BIGINT, gas STRING, rss ARRAY<DOUBLE>"
    )
    if large is not None:
        large = materialize(
            _centred(materialize(_aggregate_slot_points(large).drop("stretch")))
        )
        partial_rss = partial_rss.unionByName(_rss_at_nodes_from_sums(large))
    node_sums = F.expr(
        f"array({', '.join(f'sum(rss[{i}])' for i in range(len(_CHEBYSHEV_NODES)))})"
    )
    taus = materialize(
        partial_rss.groupBy(_CHANNEL_KEY)
        .agg(node_sums.alias("rss"))
        .select(
            *_CHANNEL_KEY, F.arrow_udf(_best_tau, "DOUBLE")("rss").alias("tau_minutes")
        )
    )
    fits = join_lookup(curves, taus, _CHANNEL_KEY, "cycle")
    fits = fits.withColumn(
        "rss", F.arrow_udf(_rss_at_tau, "DOUBLE")("points", "tau_minutes")
    )
    if large is not None:
        large_fits = _fit_from_sums(join_lookup(large, taus, _CHANNEL_KEY, "seq"))
        fits = fits.drop("points").unionByName(large_fits)
    return (
        fits.groupBy(_CHANNEL_KEY)
        .agg(
            F.count("*").alias("n_slots"),
            F.sum("n_values").alias("n_values"),
            F.first("tau_minutes").alias("tau_minutes"),
            F.sum(F.col("rss") + F.col("scatter")).alias("rss"),
        )
        .withColumn(
            "suggested_discard", F.ceil(TIME_CONSTANTS_TO_SETTLE * F.col("tau_minutes"))
        )
    )


def _slot_readings(readings: DataFrame) -> DataFrame:
    """Keep readings within their slot's scheduled duration and add `t`, minutes since its start.

    Adjacent cycles share a `stretch` bucket, which co-locates them for partial aggregation.
    """
    t = minutes_between(F.col("slot_start"), F.col("datetime"))
    cycle_bucket = quotient(F.col("cycle"), _CYCLES_PER_BUCKET).alias("stretch")
    in_slot = readings.withColumn("t", t).filter("t < minutes_per_sample")
    return in_slot.select(*SLOT_KEY, cycle_bucket, "seq", "t", *GAS_COLUMNS)


def _aggregate_slot_points(readings: DataFrame) -> DataFrame:
    """Aggregate readings into one weighted point per slot, gas and timestamp.

    `scatter` is the sum of squared deviations within a point, which adds to the RSS of any fit.
    """
    return (
        unpivot_gas_values(readings)
        .groupBy("stretch", *_SLOT_KEY, "t")
        .agg(
            F.min("seq").alias("seq"),
            F.count("*").alias("n"),
            stable_avg("value").alias("mean"),
            (F.var_pop("value") * F.count("*")).alias("scatter"),
        )
    )


def _as_curves(points: DataFrame) -> DataFrame:
    """Collect each slot's `points` into a sorted array, dropping slots with too few to fit."""
    return (
        points.groupBy("stretch", *_SLOT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("t", "n", "mean"))).alias("points"),
            F.sum("n").alias("n_values"),
            F.sum("scatter").alias("scatter"),
        )
        .filter(F.size("points") >= MIN_TIME_POINTS)
        .drop("stretch")
    )


def _centred(points: DataFrame) -> DataFrame:
    """Shift each slot's `t` to start at zero and centre its `mean`, for numerical stability."""
    t, n, mean = F.col("t"), F.col("n"), F.col("mean")
    aggs = {"first_t": (F.min, t), "total": (F.sum, n * mean), "total_n": (F.sum, n)}
    with_totals = with_group_aggregates(
        points, _SLOT_KEY, "seq", n_times=(F.sum, F.lit(1)), **aggs
    )
    return with_totals.filter(F.col("n_times") >= MIN_TIME_POINTS).withColumns(
        {"t": t - F.col("first_t"), "mean": mean - F.col("total") / F.col("total_n")}
    )


def _fit_from_sums(centred_points: DataFrame) -> DataFrame:
    """Compute `rss` per slot and `tau_minutes` from weighted sums of the centred points."""
    n = F.col("n")
    x = F.expm1(-F.col("t") / F.col("tau_minutes"))
    y = F.col("mean")
    explained_ss = F.sum(n * x * y) ** 2 / (
        F.sum(n * x * x) - F.sum(n * x) ** 2 / F.sum(n)
    )
    return centred_points.groupBy(*_SLOT_KEY, "tau_minutes").agg(
        F.sum(n).alias("n_values"),
        F.sum("scatter").alias("scatter"),
        F.greatest(F.sum(n * y * y) - explained_ss, F.lit(0.0)).alias("rss"),
    )


def _rss_at_nodes_from_sums(centred_points: DataFrame) -> DataFrame:
    candidates = centred_points.withColumn(
        "tau_minutes", F.explode(F.lit(_node_to_tau(_CHEBYSHEV_NODES)))
    )
    rss_by_tau = F.sort_array(F.collect_list(F.struct("tau_minutes", "rss")))["rss"]
    return (
        _fit_from_sums(candidates)
        .groupBy(_SLOT_KEY)
        .agg(rss_by_tau.alias("rss"))
        .select(*_CHANNEL_KEY, "rss")
    )


class _CurveBatch:
    """A batch of slot curves, stored as flat arrays for vectorized fitting."""

    def __init__(self, points: pa.Array):
        self._sizes = points.value_lengths().to_numpy()
        self._starts = np.cumsum(self._sizes) - self._sizes
        t, self._n, mean = (column.to_numpy() for column in points.flatten().flatten())
        self._total_n = self._sum(1)
        self._t = t - self._per_point(t[self._starts])
        self._times, self._time_index = np.unique(self._t, return_inverse=True)
        self._y = self._centred(mean - self._per_point(mean[self._starts]))

    def rss(self, tau: np.ndarray) -> np.ndarray:
        """Return each curve's residual sum of squares, given one tau per curve."""
        x = self._centred(np.expm1(-self._t / self._per_point(tau)))
        slope = self._sum(x * self._y) / self._sum(x * x)
        return self._sum((self._y - self._per_point(slope) * x) ** 2)

    def quick_rss(self, taus: np.ndarray) -> np.ndarray:
        """Compute `rss` for each tau from sums: faster, but less precise for near-perfect fits."""
        weighted_y, explained_ss = self._n * self._y, []
        for tau in taus:
            x = np.expm1(self._times / -tau)[self._time_index]
            weighted_x = self._n * x
            sum_x, sum_xx, sum_xy = (
                np.add.reduceat(terms, self._starts)
                for terms in (weighted_x, weighted_x * x, weighted_y * x)
            )
            explained_ss.append(sum_xy**2 / (sum_xx - sum_x**2 / self._total_n))
        return (self._sum(self._y**2) - np.array(explained_ss)).T

    def _per_point(self, per_curve: np.ndarray) -> np.ndarray:
        return np.repeat(per_curve, self._sizes)

    def _sum(self, values: float | np.ndarray) -> np.ndarray:
        return np.add.reduceat(self._n * values, self._starts)

    def _centred(self, values: np.ndarray) -> np.ndarray:
        return values - self._per_point(self._sum(values) / self._total_n)


def _node_to_tau(node: np.ndarray) -> np.ndarray:
    """Map [-1, 1] onto `TAU_RANGE`, linearly in ln(tau)."""
    low, high = TAU_RANGE
    return np.clip(low * (high / low) ** ((node + 1) / 2), low, high)


def _rss_at_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        curves = _CurveBatch(batch["points"])
        run_ids, gases = (
            batch[name].to_numpy(zero_copy_only=False) for name in _CHANNEL_KEY
        )
        key_changed = (run_ids[1:] != run_ids[:-1]) | (gases[1:] != gases[:-1])
        group_starts = np.flatnonzero(np.r_[True, key_changed])
        sums = np.add.reduceat(
            curves.quick_rss(_node_to_tau(_CHEBYSHEV_NODES)), group_starts
        )
        yield batch.select(_CHANNEL_KEY).take(group_starts).append_column(
            "rss", pa.array(list(sums))
        )


def _best_tau(node_sums: pa.Array) -> pa.Array:
    sums = node_sums.flatten().to_numpy().reshape(-1, len(_CHEBYSHEV_NODES))
    coefficients = chebyshev.chebfit(
        _CHEBYSHEV_NODES, sums.T, len(_CHEBYSHEV_NODES) - 1
    )
    best, radius = np.zeros(len(sums)), 1.0
    for n_steps in (64, 8, 8, 8, 8, 8):
        grid = np.clip(
            best + np.linspace(-radius, radius, 2 * n_steps + 1)[:, None], -1, 1
        )
        rss = chebyshev.chebval(grid, coefficients, tensor=False)
        best = grid[rss.argmin(axis=0), np.arange(len(sums))]
        radius = radius / n_steps
    return pa.array(_node_to_tau(best))


def _rss_at_tau(points: pa.Array, tau: pa.Array) -> pa.Array:
    return pa.array(_CurveBatch(points).rss(tau.to_numpy()))
