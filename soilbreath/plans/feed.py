"""Transform typed readings from networked analysers into settled readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soilbreath.functions.numbers import moles_per_litre
from soilbreath.gases import FEED_CHANNELS, UNIT_SCALES
from soilbreath.operators import feed, schedule
from soilbreath.operators.flux import attach_molar_mass, compute_flux, with_flux
from soilbreath.operators.settings import valid_settings
from soilbreath.plans.flux import FluxPlan
from soilbreath.plans.schedule import SchedulePlan
from soilbreath.scale.salting import MAX_BLOCK_ROWS, block_index, join_lookup
from soilbreath.scale.scratch import materialize_lookup


class FeedPlan(SchedulePlan):
    """Schedule plan for timestamped feed readings. Its `run_facts` also include `measured`."""

    def __init__(self, readings: DataFrame, run_facts: DataFrame):
        super().__init__(readings.filter("datetime IS NOT NULL"), run_facts)

    @classmethod
    def of(cls, readings: DataFrame, runs: DataFrame) -> "FeedPlan":
        """Build a plan for runs with valid settings, allowing any number of duplicate readings."""
        block_stats = readings.groupBy("run_id", block_index("seq")).agg(
            F.count("*").alias("n_rows"),
            F.min(schedule.timed_seq()).alias("first_seq"),
            schedule.run_origin(),
            feed.measured_gases_bitmask(),
        )
        run_stats = block_stats.groupBy("run_id").agg(
            F.min_by("origin", "first_seq").alias("origin"),
            F.bit_or("measured").alias("measured"),
            (F.count("*") > 1).alias("is_long"),
            (F.max("n_rows") > MAX_BLOCK_ROWS).alias("is_crowded"),
        )
        # Runs without settings are dropped after the shuffle, so include them in the skew check.
        run_facts = materialize_lookup(
            run_stats.join(valid_settings(runs), "run_id", "left")
        )
        if not run_facts.filter("is_crowded").isEmpty():
            readings = feed.deduplicate_readings(readings)
        return cls(readings, run_facts.filter("total_cycles IS NOT NULL"))

    def flux(self, gas_masses: DataFrame, keep_settling: bool = False) -> FluxPlan:
        """Build the downstream flux plan. Set `keep_settling` to analyse the settling period."""
        return build_feed_flux_plan(
            self.marked if keep_settling else self.settled, gas_masses
        )


def build_feed_flux_plan(marked_readings: DataFrame, gas_masses: DataFrame) -> FluxPlan:
    """Build a flux plan from a subset of `FeedPlan.marked`."""

    def unpivot(readings: DataFrame) -> DataFrame:
        return with_flux(
            attach_molar_mass(feed.measured_concentrations(readings), gas_masses)
        )

    return FluxPlan(marked_readings, ["measured", *feed.GAS_COLUMNS], unpivot)


def flux_columns(gas_masses: DataFrame) -> dict[str, Column]:
    """Return a flux expression for each feed gas, which is null if the gas has no molar mass.

    The expressions require the run's settings columns on each reading.
    """
    masses = [
        F.min(F.when(F.col("gas") == channel.gas, F.col("molar_mass")))
        for channel in FEED_CHANNELS
    ]
    mass_array = gas_masses.agg(F.array(*masses)).scalar()
    return {
        channel.gas: compute_flux(
            moles_per_litre(F.col(channel.column), UNIT_SCALES[channel.unit]),
            mass_array[index],
        )
        for index, channel in enumerate(FEED_CHANNELS)
    }


def molar_concentrations(readings: DataFrame) -> DataFrame:
    """Return the concentration in mol/L per distinct reading and gas measured by its run.

    Does not require run settings.
    """
    gas_bitmasks = materialize_lookup(
        readings.groupBy("run_id").agg(feed.measured_gases_bitmask())
    )
    deduplicated = join_lookup(
        feed.deduplicate_readings(readings), gas_bitmasks, ["run_id"], "seq"
    )
    return feed.measured_concentrations(deduplicated).select(
        "run_id", "seq", "datetime", "gas", "concentration"
    )
