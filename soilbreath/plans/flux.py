"""Compute blank-corrected results from settled readings. Shared by logs and the live feed."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilbreath.functions.times import seconds_between
from soilbreath.operators import statistics
from soilbreath.operators.blank import mark_blanks, subtract_blank
from soilbreath.operators.reports import deduplicate_by_timestamp
from soilbreath.operators.schedule import SLOT_KEY
from soilbreath.scale.salting import (
    MAX_BLOCK_ROWS,
    SALT,
    join_lookup,
    partition_and_join,
    with_salt,
)
from soilbreath.scale.scratch import materialize, materialize_lookup

# Reading and run columns that `FluxPlan` requires in addition to the gas columns.
FLUX_INPUTS = [
    *("run_id", "seq", "datetime", "cycle", "sample", "slot_start"),
    *("origin", "flow_rate", "soil_surface_area", "blank_mode", "blank_index"),
]
_BLANK_COLUMNS = ["blank_mode", "blank_index", "blank_cycle", "is_blank"]


class FluxPlan:
    """Compute fluxes, blanks and statistics from settled readings joined with their run settings.

    Readings stay in wide format, with their gases in `gas_columns`, through every shuffle.
    `unpivot` is applied afterwards to produce one row per `gas` with its `flux`.
    """

    def __init__(
        self,
        settled: DataFrame,
        gas_columns: Sequence[str],
        unpivot: Callable[[DataFrame], DataFrame],
        is_stored: bool = False,
    ):
        self._readings = mark_blanks(settled.select(*FLUX_INPUTS, *gas_columns))
        self._readings_are_stored = is_stored
        self._unpivot = unpivot
        self._stored_shown: DataFrame | None = None

    def store_readings(self) -> "FluxPlan":
        """Materialize the settled readings for callers that scan them more than once."""
        if not self._readings_are_stored:
            self._readings = materialize(self._readings)
            self._readings_are_stored = True
        return self

    @property
    def fluxes(self) -> DataFrame:
        """One row per reading and gas with its `flux`. Blanks are included and flagged."""
        return self._unpivot(self._readings)

    @property
    def blank_means(self) -> DataFrame:
        """The baseline flux for each run, cycle and gas."""
        return statistics.blank_means(statistics.flux_moments(self.fluxes))

    @cached_property
    def corrected(self) -> DataFrame:
        """The non-blank fluxes with `flux_blank_avg` and `flux_corrected`."""
        readings = self._non_blank_readings
        join_keys = ["run_id", "blank_cycle"]
        means = self.blank_means.withColumnRenamed("cycle", "blank_cycle")
        blanks = materialize_lookup(
            statistics.pack_by_gas(means, join_keys, ["flux_blank_avg"])
        )
        return self._correct(readings, blanks, join_keys)

    @cached_property
    def slots(self) -> DataFrame:
        """The rows of `slot_statistics`, including their blank statistics."""
        slots = statistics.correct_slots(
            materialize(statistics.flux_moments(self.fluxes))
        )
        return materialize(slots) if self._readings_are_stored else slots

    @property
    def slot_statistics(self) -> DataFrame:
        """Blank-corrected mean, standard deviation and standard error per slot and gas."""
        return self.slots.select(statistics.SLOT_COLUMNS)

    @cached_property
    def slot_figures(self) -> DataFrame:
        """One row per non-blank slot, with its blank mean and statistics keyed by gas."""
        slots = self.store_readings().slots
        return materialize_lookup(
            statistics.pack_by_gas(slots, SLOT_KEY, statistics.SLOT_STATS_COLUMNS)
        )

    @property
    def metrics(self) -> DataFrame:
        """All six metrics for every non-blank reading and gas."""
        return self._correct(self._non_blank_readings, self.slot_figures, SLOT_KEY)

    @property
    def shown(self) -> DataFrame:
        """The non-blank readings used in reports (the first per timestamp), with `figures`."""
        if self._stored_shown is None:
            self._stored_shown = materialize(self._show())
        return self._stored_shown

    @property
    def reported(self) -> DataFrame:
        """The six metrics per gas for the readings used in reports.

        Only one pass is needed, so `shown` is reused only if it is already materialized.
        """
        report_readings = self._stored_shown or self._show()
        return subtract_blank(
            statistics.unpack_gas_stats(self._unpivot(report_readings))
        )

    @property
    def _non_blank_readings(self) -> DataFrame:
        return self.store_readings()._readings.filter("NOT is_blank")

    def _show(self) -> DataFrame:
        """Join slot statistics and deduplicate, sharing one shuffle by slot and time block."""
        elapsed_seconds = seconds_between(F.col("slot_start"), F.col("datetime")).cast(
            "long"
        )
        readings = with_salt(self._non_blank_readings, elapsed_seconds)
        readings = readings.drop("slot_start", "origin", *_BLANK_COLUMNS)
        partition_keys = [*SLOT_KEY, SALT]
        is_oversized = F.col("count") > MAX_BLOCK_ROWS
        block_sizes = readings.groupBy(partition_keys).count()
        skewed_blocks = materialize(
            block_sizes.filter(is_oversized | (F.col(SALT) != 0))
        )
        if not skewed_blocks.filter(is_oversized).isEmpty():
            readings = deduplicate_by_timestamp(readings)
        joined = partition_and_join(
            readings, self.slot_figures, SLOT_KEY, skewed_blocks
        )
        return deduplicate_by_timestamp(joined, partition_keys).drop(SALT)

    def _correct(
        self, readings: DataFrame, gas_stats: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        fluxes = self._unpivot(
            join_lookup(readings, gas_stats, join_keys, "seq", "left")
        )
        return subtract_blank(statistics.unpack_gas_stats(fluxes))
