"""Slot-level quality checks for schedule coverage, missing blanks and spikes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soilbreath.functions.numbers import MAD_TO_STD, quotient
from soilbreath.operators.schedule import SLOT_KEY
from soilbreath.operators.statistics import SLOT_GAS_KEY
from soilbreath.scale.medians import COLLECT_LIMIT, compute_robust_stats
from soilbreath.scale.ranges import explode_range
from soilbreath.scale.salting import join_lookup
from soilbreath.scale.scratch import materialize


def schedule_coverage(run_facts: DataFrame, marked_readings: DataFrame) -> DataFrame:
    """Return reading counts and a status for each planned slot of runs with timestamped readings."""
    samples_per_cycle = F.col("samples_per_cycle")
    last_slot = F.col("total_cycles") * samples_per_cycle - 1
    started_runs = run_facts.filter("origin IS NOT NULL")
    planned_slots = explode_range(
        started_runs, F.lit(0).cast("long"), last_slot, "slot"
    ).select(
        "run_id",
        (quotient(F.col("slot"), samples_per_cycle) + 1).alias("cycle"),
        (F.col("slot") % samples_per_cycle + 1).alias("sample"),
    )
    counts = marked_readings.groupBy(SLOT_KEY).agg(
        F.count("*").alias("n_readings"),
        F.count_if("settled").alias("n_kept"),
        F.count_if("overrun").alias("n_overrun"),
    )
    status = (
        F.when(F.col("n_readings") == 0, "missing")
        .when(F.col("n_kept") == 0, "all_settling")
        .otherwise("measured")
    )
    return (
        planned_slots.join(counts, SLOT_KEY, "left")
        .fillna(0)
        .withColumn("status", status)
    )


def missing_blanks(slots: DataFrame) -> DataFrame:
    """Return cycles that can't be blank-corrected, with the reason and number of affected fluxes."""
    reason = F.when(F.col("blank_n_rows").isNull(), "no_blank_rows").otherwise(
        "blank_all_null"
    )
    return (
        slots.filter("flux_blank_avg IS NULL")
        .groupBy("run_id", "cycle", "gas", "blank_mode", reason.alias("reason"))
        .agg(F.count("*").alias("n_samples"), F.sum("n_fluxes").alias("n_lost"))
    )


def spike_readings(
    fluxes: DataFrame,
    min_score: float = 5,
    min_values: int = 5,
    collect_limit: int = COLLECT_LIMIT,
) -> DataFrame:
    """Return fluxes whose absolute robust z-score (from the slot's median and MAD) exceeds `min_score`."""

    def robust_z_score(flux_col: str) -> Column:
        return F.try_divide(
            F.col(flux_col) - F.col("median"), MAD_TO_STD * F.col("mad")
        )

    def is_spike(flux_col: str) -> Column:
        return F.abs(robust_z_score(flux_col)) > min_score

    non_null_fluxes = fluxes.filter("flux IS NOT NULL").select(
        *SLOT_GAS_KEY, "seq", "flux"
    )
    slot_stats = compute_robust_stats(
        non_null_fluxes.toDF(*SLOT_GAS_KEY, "position", "value"),
        SLOT_GAS_KEY,
        collect_limit,
    )
    # A slot has a spike only if its min or max is one, so only those few slots are joined back.
    slots_with_spikes = materialize(
        slot_stats.all.filter(F.col("n_values") >= min_values)
        .filter(is_spike("lowest") | is_spike("highest"))
        .select(*SLOT_GAS_KEY, "median", "mad")
    )
    return (
        join_lookup(non_null_fluxes, slots_with_spikes, SLOT_GAS_KEY, "seq")
        .filter(is_spike("flux"))
        .select(
            "run_id",
            "seq",
            "cycle",
            "sample",
            "gas",
            "flux",
            F.col("median").alias("slot_median"),
            robust_z_score("flux").alias("score"),
        )
    )
