"""Sensitivity of results to the settling time discarded after each chamber switch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soilbreath.functions.numbers import stable_avg, steady_std
from soilbreath.functions.times import whole_minutes_between
from soilbreath.operators.statistics import group_by_slot_or_blank
from soilbreath.scale.salting import join_lookup
from soilbreath.scale.scratch import materialize


def settling_sensitivity(
    fluxes: DataFrame, trial_minutes: Sequence[int] = (0, 1, 2, 3, 5)
) -> DataFrame:
    """Average the slot results per run, gas and trial settling time.

    `fluxes` must still include the settling readings. All trials are computed in a single pass.
    """

    def aggregate_trial(minutes: int) -> Column:
        is_settled = F.col("minutes_in") >= minutes
        flux = F.when(is_settled, F.col("flux"))
        return F.struct(
            F.lit(minutes).alias("trial_minutes"),
            F.count(flux).alias("n_values"),
            stable_avg(flux).alias("avg"),
            F.try_divide(steady_std(flux), F.sqrt(F.count_if(is_settled))).alias("sem"),
        )

    elapsed_minutes = whole_minutes_between(F.col("slot_start"), F.col("datetime"))
    trial_stats = materialize(
        group_by_slot_or_blank(fluxes.withColumn("minutes_in", elapsed_minutes)).agg(
            F.array(*map(aggregate_trial, trial_minutes)).alias("trials")
        )
    )
    join_keys = ["run_id", "blank_cycle", "gas"]
    blanks = trial_stats.filter("is_blank").select(
        *join_keys, F.col("trials.avg").alias("blank_avgs")
    )
    return (
        join_lookup(trial_stats.filter("NOT is_blank"), blanks, join_keys, "cycle")
        .select(
            "run_id",
            "gas",
            "blank_avgs",
            F.posexplode("trials").alias("index", "trial"),
        )
        .selectExpr(
            "run_id", "gas", "trial.*", "trial.avg - blank_avgs[index] AS corrected"
        )
        .filter("corrected IS NOT NULL")
        .groupBy("run_id", "gas", "trial_minutes")
        .agg(
            F.count("*").alias("n_slots"),
            F.sum("n_values").alias("n_values"),
            F.avg("corrected").alias("mean_flux"),
            F.avg("sem").alias("mean_sem"),
        )
    )
