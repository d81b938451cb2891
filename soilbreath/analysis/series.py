"""Time series of concentrations and slot fluxes: resampling, rolling averages and correlation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soilbreath.functions.numbers import all_equal
from soilbreath.functions.times import (
    micros_since_year_one,
    period_number,
    period_start,
)
from soilbreath.operators.feed import (
    GAS_COLUMNS,
    unpivot_gas_values,
    timed_readings,
    to_concentration,
)
from soilbreath.operators.statistics import SERIES_KEY, SLOT_GAS_KEY, measured_slots
from soilbreath.scale.ordering import overlapping_blocks


def resample_minutes(readings: DataFrame, max_gap_minutes: int = 10) -> DataFrame:
    """Resample to mean concentration per clock minute, linearly interpolating short gaps."""
    minute = F.col("minute")
    minute_means = (
        timed_readings(readings)
        .groupBy("run_id", period_number(F.col("datetime")).alias("minute"))
        .agg(
            *[F.avg(column).alias(column) for column in GAS_COLUMNS],
            F.array(*map(F.count, GAS_COLUMNS)).alias("counts"),
        )
    )
    preceding_window = (
        Window.partitionBy("run_id", "block")
        .orderBy(minute)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_means = [F.last(column, ignorenulls=True) for column in GAS_COLUMNS]
    last_minutes = [
        F.max(F.when(F.col(column).isNotNull(), minute)) for column in GAS_COLUMNS
    ]
    with_last_values = overlapping_blocks(
        minute_means, minute, max_gap_minutes
    ).withColumns(
        {
            "last_means": F.array(
                *[expr.over(preceding_window) for expr in last_means]
            ),
            "last_minutes": F.array(
                *[expr.over(preceding_window) for expr in last_minutes]
            ),
        }
    )

    channel = F.col("channel")
    value = F.col("value")
    offset = F.col("back")
    gap = minute - F.col("last_minutes")[channel]
    n_missing = F.when(gap <= max_gap_minutes, gap - 1).otherwise(0)
    interpolated = value + (F.col("last_means")[channel] - value) * offset / gap
    return to_concentration(
        unpivot_gas_values(with_last_values.filter("NOT lent"))
        .withColumn("back", F.explode(F.sequence(F.lit(0), n_missing)))
        .select(
            "run_id",
            "gas",
            period_start(minute - offset).alias("minute_start"),
            F.when(offset == 0, F.col("counts")[channel])
            .otherwise(0)
            .alias("n_values"),
            F.when(offset == 0, value).otherwise(interpolated).alias("value"),
            channel,
        )
    )


def rolling_flux(slots: DataFrame, window_minutes: int = 180) -> DataFrame:
    """Return each slot with its chamber's mean flux over the trailing window."""
    time = F.col("first_datetime")
    flux_column = "flux_corrected_avg"
    trailing_window = (
        Window.partitionBy(*SERIES_KEY, "block")
        .orderBy("micros")
        .rangeBetween(1 - window_minutes * 60_000_000, 0)
    )
    return (
        overlapping_blocks(slots, period_number(time), window_minutes)
        .withColumn("micros", micros_since_year_one(time))
        .withColumns(
            {
                "n_slots": F.count(flux_column).over(trailing_window),
                "rolling_avg": F.avg(flux_column).over(trailing_window),
            }
        )
        .filter("NOT lent")
        .select(*SLOT_GAS_KEY, time, flux_column, "n_slots", "rolling_avg")
    )


def gas_correlations(slots: DataFrame, min_cycles: int = 3) -> DataFrame:
    """Compute the correlation and regression slope for each pair of gases in a chamber.

    Pairs are generated within one row per slot, whose size is bounded by the gas catalogue.
    """
    gases = F.col("gases")

    def pair_with_later_gases(gas: Column, index: Column) -> Column:
        later_gases = F.slice(gases, index + 2, F.size(gases))
        return F.transform(
            later_gases, lambda other: F.struct(gas.alias("a"), other.alias("b"))
        )

    a, b = F.col("a.value"), F.col("b.value")
    covariance = F.when(~all_equal(a) & ~all_equal(b), F.covar_pop(a, b))
    return (
        measured_slots(slots)
        .groupBy("run_id", "sample", "cycle")
        .agg(F.sort_array(F.collect_list(F.struct("gas", "value"))).alias("gases"))
        .select(
            "run_id",
            "sample",
            F.inline(F.flatten(F.transform(gases, pair_with_later_gases))),
        )
        .groupBy(
            "run_id",
            "sample",
            F.col("a.gas").alias("gas_a"),
            F.col("b.gas").alias("gas_b"),
        )
        .agg(
            F.count("*").alias("n_cycles"),
            F.try_divide(covariance, F.stddev_pop(a) * F.stddev_pop(b)).alias(
                "correlation"
            ),
            F.try_divide(covariance, F.var_pop(a)).alias("slope"),
        )
        .filter(F.col("n_cycles") >= min_cycles)
    )
