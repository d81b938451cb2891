"""Cumulative emissions per chamber and run, and comparisons between chambers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soilbreath.functions.numbers import steady_std
from soilbreath.functions.text import strip
from soilbreath.functions.times import minutes_between
from soilbreath.operators.statistics import SERIES_KEY, measured_slots
from soilbreath.scale.ordering import with_previous
from soilbreath.scale.salting import join_lookup

# Nitrogen atoms per molecule. NOY and NOY-NO are excluded as they are sums of some of these gases.
NITROGEN_ATOMS = {"NH3": 1, "N2O": 2, "NO": 1, "NO2": 1, "HONO": 1}
CONTROL = "control"


def cumulative_emissions(slots: DataFrame) -> DataFrame:
    """Integrate flux per chamber and gas with the trapezoidal rule, spanning missing cycles."""
    interval_minutes = minutes_between(
        F.col("previous_first_datetime"), F.col("first_datetime")
    )
    total = F.coalesce(
        F.sum((F.col("value") + F.col("previous_value")) / 2 * interval_minutes),
        F.lit(0.0),
    )
    duration = minutes_between(F.min("first_datetime"), F.max("first_datetime"))
    return (
        with_previous(
            measured_slots(slots), SERIES_KEY, "cycle", ["first_datetime", "value"]
        )
        .groupBy(SERIES_KEY)
        .agg(
            F.count("*").alias("n_slots"),
            duration.alias("duration_minutes"),
            total.alias("total_ng_m2"),
            F.coalesce(F.try_divide(total, duration), F.max("value")).alias(
                "mean_flux"
            ),
        )
    )


def join_chamber_metadata(
    emissions: DataFrame, runs: DataFrame, chambers: DataFrame
) -> DataFrame:
    """Join each row to its chamber's soil metadata, dropping rows with no matching chamber."""
    with_experiment = join_lookup(
        emissions, runs.select("run_id", "experiment_id"), ["run_id"], "sample"
    )
    chamber_metadata = chambers.withColumnRenamed("sample_no", "sample")
    return join_lookup(
        with_experiment, chamber_metadata, ["experiment_id", "sample"], "run_id"
    )


def nitrogen_budget(emissions: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute per-gas and net nitrogen flux per experiment and chamber, averaged over analysers."""
    experiments = runs.filter("experiment_id IS NOT NULL").select(
        "run_id", "experiment_id"
    )
    nitrogen_emissions = emissions.filter(F.col("gas").isin(*NITROGEN_ATOMS))
    n_atoms = F.coalesce(
        *[F.when(F.col("gas") == gas, n) for gas, n in NITROGEN_ATOMS.items()]
    )
    flux = F.col("nitrogen_flux")
    positive_flux = F.when(flux > 0, flux)
    chamber_window = Window.partitionBy("experiment_id", "sample")
    return (
        join_lookup(nitrogen_emissions, experiments, ["run_id"], "sample")
        .groupBy("experiment_id", "sample", "gas")
        .agg(
            F.count("*").alias("n_runs"),
            (F.avg("mean_flux") * n_atoms).alias("nitrogen_flux"),
        )
        .withColumns(
            {
                "net_nitrogen_flux": F.sum(flux).over(chamber_window),
                "emission_share": positive_flux
                / F.sum(positive_flux).over(chamber_window),
            }
        )
    )


def treatment_effects(chamber_emissions: DataFrame) -> DataFrame:
    """Compute the mean flux difference from same-run control chambers per gas and treatment."""
    treatment = F.col("treatment")
    control_flux = F.max(F.when(treatment == CONTROL, F.col("flux")))
    return (
        chamber_emissions.withColumn("treatment", F.lower(strip(treatment)))
        .filter(treatment != "")
        .groupBy("run_id", "gas", "treatment")
        .agg(F.avg("mean_flux").alias("flux"))
        .withColumn(
            "effect",
            F.col("flux") - control_flux.over(Window.partitionBy("run_id", "gas")),
        )
        .filter((treatment != CONTROL) & F.col("effect").isNotNull())
        .groupBy("gas", "treatment")
        .agg(
            F.count("*").alias("n_runs"),
            F.avg("effect").alias("mean_effect"),
            (steady_std("effect") / F.sqrt(F.count("*"))).alias("sem_effect"),
        )
    )


def top_emitters(slots: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N chambers by peak flux per gas. Each task shuffles only its local top N."""
    peak = F.max(
        F.struct(
            "value", (-F.col("cycle")).alias("earliness"), "cycle", "first_datetime"
        )
    )
    rank_window = Window.partitionBy("gas").orderBy(
        F.desc("peak_flux"), "run_id", "sample"
    )
    return (
        measured_slots(slots)
        .groupBy(SERIES_KEY)
        .agg(
            peak["cycle"].alias("peak_cycle"),
            peak["first_datetime"].alias("peak_datetime"),
            peak["value"].alias("peak_flux"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "gas",
            "place",
            "run_id",
            "sample",
            "peak_cycle",
            "peak_datetime",
            "peak_flux",
        )
    )
