"""Assign rows to schedule slots in a single shuffle. Shared by logs and the live feed."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from soilbreath.operators import schedule
from soilbreath.scale.salting import (
    fits_broadcast,
    join_lookup,
    partition_and_join,
    with_salt,
)
from soilbreath.scale.scratch import materialize_lookup


class SchedulePlan:
    """Assign rows of `run_id`, `seq` and `datetime` to slots and flag the settled readings.

    The input may contain a few duplicates of each row.

    `run_facts` has one row per run to process: its eight settings, its `origin`, and `is_long`,
    which must be true if its `seq` spans multiple blocks. `decode` is applied after `run_facts` is
    joined, and may populate timestamps and values or drop rows.

    The join, deduplication and slot start calculation share one shuffle by run and block. Only long
    runs need a second pass, over fewer columns, to propagate slot starts to later blocks.

    Two cheaper tables can be used in place of `rows`: `clocks` for the second pass, which only needs
    timestamps, and `places` to identify the blocks that contain each run's `seq` values.
    """

    def __init__(
        self,
        rows: DataFrame,
        run_facts: DataFrame,
        decode: Callable[[DataFrame], DataFrame] = lambda df: df,
        clocks: DataFrame | None = None,
        places: DataFrame | None = None,
    ):
        self.run_facts = run_facts
        self._rows = rows
        self._decode = decode
        self._clocks = clocks or rows
        self._places = places or rows

    @cached_property
    def labelled(self) -> DataFrame:
        """Deduplicated readings with their `run_facts` columns, cycle and sample."""
        return self._mark(with_salt(self._rows, "seq")).drop("slot_start", "settled")

    @cached_property
    def marked(self) -> DataFrame:
        """The labelled readings with `slot_start` and `settled`."""
        salted = with_salt(self._rows, "seq")
        long_runs = self.run_facts.filter("is_long")
        if long_runs.isEmpty():
            return self._mark(salted)
        if not fits_broadcast(long_runs):
            long_runs = materialize_lookup(long_runs)
        long_run_rows = self._label(
            join_lookup(self._clocks, long_runs, ["run_id"], "seq", places=self._places)
        )
        start_markers = schedule.start_notices(with_salt(long_run_rows, "seq")).drop(
            "cycle", "sample"
        )
        return self._mark(salted.unionByName(start_markers, allowMissingColumns=True))

    @property
    def settled(self) -> DataFrame:
        """The labelled readings taken after the settling period."""
        return schedule.discard_settling(self.marked)

    def _mark(self, salted: DataFrame) -> DataFrame:
        salts = with_salt(self._places, "seq")
        joined = partition_and_join(salted, self.run_facts, ["run_id"], salts)
        return schedule.mark_settling_salted(self._label(joined))

    def _label(self, joined: DataFrame) -> DataFrame:
        return schedule.label_slots(self._decode(joined))
