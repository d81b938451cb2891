"""Incrementally update slot statistics for corrected settings and late-arriving readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilbreath.config import SETTING_COLUMNS
from soilbreath.operators.feed import deduplicate_readings
from soilbreath.operators.statistics import SLOT_COLUMNS
from soilbreath.plans import FeedPlan
from soilbreath.scale.salting import filter_by_ids
from soilbreath.scale.scratch import materialize
from soilbreath.sources.stored_table import StoredTable


class SlotStore:
    """Maintains `slot_statistics` and tracks the settings used for each run in `applied_settings`.

    A single reading or setting can shift a run's origin and therefore all of its slots, so updates
    are applied per run: all of its rows are replaced and flagged as `recomputed`.
    """

    def __init__(self, output_folder: str, gas_masses: DataFrame):
        self._gas_masses = gas_masses
        self.slots = StoredTable(
            gas_masses.sparkSession, f"{output_folder}/slot_statistics"
        )
        self._applied = StoredTable(
            gas_masses.sparkSession, f"{output_folder}/applied_settings"
        )

    def exists(self) -> bool:
        """Return whether `build` has completed for this output folder."""
        return self._applied.exists()

    def build(self, readings: DataFrame, runs: DataFrame) -> DataFrame:
        """Perform a full refresh of all runs and return the stored table."""
        stored = self.slots.replace_all(self._compute(readings, runs, recomputed=False))
        self._applied.replace_all(runs.select("run_id", *SETTING_COLUMNS))
        return stored

    def apply_settings(self, readings: DataFrame, runs: DataFrame) -> DataFrame:
        """Recompute runs with new or changed settings and return the stored table."""
        settings = runs.select("run_id", *SETTING_COLUMNS)
        changed_runs = materialize(settings.subtract(self._applied.read()))
        if not changed_runs.isEmpty():
            self._recompute(readings, changed_runs)
            self._applied.replace(changed_runs.select("run_id"), changed_runs)
        return self.slots.read()

    def merge_readings(
        self, existing_readings: DataFrame, late_readings: DataFrame
    ) -> DataFrame:
        """Recompute runs with late-arriving readings and return the stored table.

        `existing_readings` is the source data for the stored rows. It may overlap `late_readings`.
        """
        late_run_ids = late_readings.select("run_id").distinct()
        affected_runs = materialize(self._applied.read().join(late_run_ids, "run_id"))
        if not affected_runs.isEmpty():
            self._recompute(existing_readings.unionByName(late_readings), affected_runs)
        return self.slots.read()

    def _recompute(self, readings: DataFrame, runs: DataFrame) -> None:
        run_ids = runs.select("run_id")
        # Deduplicate first: duplicates of a reading share a salt and would skew the join.
        run_readings = materialize(
            filter_by_ids(deduplicate_readings(readings), run_ids, "seq")
        )
        self.slots.replace(run_ids, self._compute(run_readings, runs, recomputed=True))

    def _compute(
        self, readings: DataFrame, runs: DataFrame, recomputed: bool
    ) -> DataFrame:
        slots = FeedPlan.of(readings, runs).flux(self._gas_masses).slots
        return slots.select(*SLOT_COLUMNS, F.lit(recomputed).alias("recomputed"))
