"""Test the pipeline from readings to slot statistics with hand-calculated cases and invariants."""

import math

import pytest
from pyspark.sql import functions as F

from soilbreath.gases import default_gas_masses
from soilbreath.operators.statistics import METRICS, SLOT_METRICS
from soilbreath.plans import FeedPlan
from tests.comparing import assert_same_rows
from tests.made_up import make_reading, run, table

# The flux of 1 ppm of a nitrogen gas when flow and area are 1.
FLUX_PER_PPM = 572.5124005084639


def build_feed_plan(spark, readings, *runs) -> FeedPlan:
    return FeedPlan.of(table(spark, "readings", readings), table(spark, "runs", runs))


def make_readings_at(minutes, run_id=1):
    return [make_reading(run_id, seq, minute) for seq, minute in enumerate(minutes)]


def collect_sorted(df, *columns):
    return [
        tuple(row) for row in df.orderBy("run_id", "seq").select(*columns).collect()
    ]


def convert_to_ppm(*columns):
    return [F.col(column) / FLUX_PER_PPM for column in columns]


def test_samples_wrap_around_and_cycles_increment(spark):
    readings = make_readings_at(i / 2 for i in range(12))
    plan = build_feed_plan(
        spark, readings, run(1, total_cycles=3, minutes_per_sample=1)
    )
    expected = [(cycle, sample) for cycle in (1, 2, 3) for sample in (1, 1, 2, 2)]
    assert collect_sorted(plan.labelled, "cycle", "sample") == expected


def test_labels_readings_before_and_after_schedule(spark):
    readings = make_readings_at([None, 0.9, -0.6, 0.1, 1.2, 120.9, 131])
    plan = build_feed_plan(
        spark, readings, run(1, samples_per_cycle=6, minutes_per_sample=10)
    )
    assert collect_sorted(
        plan.labelled, "elapsed_minutes", "cycle", "sample", "overrun"
    ) == [
        (0, 1, 1, False),
        (-1, 0, 6, False),
        (0, 1, 1, False),
        (0, 1, 1, False),
        (120, 2, 1, True),
        (130, 2, 2, True),
    ]


def test_extreme_settings_do_not_overflow(spark):
    max_settings = dict.fromkeys(
        ["total_cycles", "samples_per_cycle", "minutes_per_sample"], 2**63 - 1
    )
    plan = build_feed_plan(
        spark,
        make_readings_at([0, 5, -5]),
        run(1, **max_settings, discard_minutes=-(2**63)),
    )
    assert collect_sorted(plan.settled, "cycle", "sample") == [
        (1, 1),
        (1, 1),
        (0, 2**63 - 1),
    ]


def test_settling_period_starts_at_first_reading_in_slot(spark):
    plan = build_feed_plan(
        spark,
        make_readings_at(i / 2 for i in range(16))
        + make_readings_at([0, 15, 16, 17, 18], run_id=2)
        + make_readings_at([0, 6, 12], run_id=3),
        run(1, minutes_per_sample=2),
        run(2, minutes_per_sample=10, discard_minutes=2),
        run(3),
    )
    expected_run_1 = [(1, seq) for seq in (2, 3, 6, 7, 10, 11, 14, 15)]
    assert collect_sorted(plan.settled, "run_id", "seq") == [
        *expected_run_1,
        (2, 3),
        (2, 4),
        (3, 2),
    ]


def test_computes_metrics_in_both_blank_modes(spark):
    values = [99, 1, 3, 99, 5, 9, 99, 2, 6, 99, 10, None]
    readings = [
        make_reading(r, i, i, no_ppm=value)
        for r in (1, 2)
        for i, value in enumerate(values)
    ]
    plan = build_feed_plan(spark, readings * 2, run(1), run(2, blank_mode="single"))
    rows = collect_sorted(
        plan.flux(default_gas_masses(spark)).metrics, "seq", *convert_to_ppm(*METRICS)
    )
    std = math.sqrt(8)
    expected = [
        (4, 5, 2, 3, 5, std, 2),
        (5, 9, 2, 7, 5, std, 2),
        (10, 10, 4, 6, 6, None, None),
        (11, None, 4, None, 6, None, None),
        (7, 2, 4.5, -2.5, -0.5, std, 2),
        (8, 6, 4.5, 1.5, -0.5, std, 2),
        (10, 10, 4.5, 5.5, 5.5, None, None),
        (11, None, 4.5, None, 5.5, None, None),
    ]
    assert rows == [pytest.approx(row) for row in expected]


def test_flux_uses_single_atom_molar_mass(spark):
    readings = [
        make_reading(1, 0, 0, n2o_ppm=1.0, co2_ppm=1.0, o3_ppm=1.0, hono_ppb=1000.0)
    ]
    flux_plan = build_feed_plan(spark, readings, run(1, discard_minutes=0)).flux(
        default_gas_masses(spark)
    )
    expected = {"N2O": 572.5124, "CO2": 490.9422, "O3": 653.9614, "HONO": 572.5124}
    assert dict(flux_plan.fluxes.select("gas", "flux").collect()) == pytest.approx(
        expected
    )


def test_handles_nulls_duplicate_timestamps_and_missing_blank(spark):
    points = [(0, 0), (3, None), (3, 7), (4, 11), (9, 5)]
    readings = [
        make_reading(1, i, minute, no_ppm=value)
        for i, (minute, value) in enumerate(points)
    ]
    flux_plan = build_feed_plan(spark, readings, run(1, discard_minutes=0)).flux(
        default_gas_masses(spark)
    )
    expected = [
        (1, None, 0, None, 9, math.sqrt(8), 1.632993),
        (3, 11, 0, 11, 9, math.sqrt(8), 1.632993),
        (4, 5, None, None, None, None, None),
    ]
    rows = collect_sorted(flux_plan.reported, "seq", *convert_to_ppm(*METRICS))
    assert rows == [pytest.approx(row) for row in expected]


def compute_slot_statistics(archive, readings=None, runs=None):
    plan = FeedPlan.of(readings or archive["readings"], runs or archive["runs"])
    return plan.flux(archive["gas_masses"]).slot_statistics


@pytest.fixture(scope="module")
def slots(odd):
    return compute_slot_statistics(odd)


def test_slot_statistics_are_independent_of_other_runs(odd, slots):
    single_run_df = odd["readings"].filter("run_id = 2").repartition(5)
    assert_same_rows(
        compute_slot_statistics(odd, single_run_df), slots.filter("run_id = 2")
    )


def test_blank_correction_cancels_constant_offset(odd, slots):
    shifted_df = odd["readings"].withColumn("co2_ppm", F.col("co2_ppm") + 400)
    assert_same_rows(compute_slot_statistics(odd, shifted_df), slots)


def test_doubling_flow_rate_doubles_slot_metrics(odd, slots):
    doubled_flow_df = odd["runs"].withColumn("flow_rate", F.col("flow_rate") * 2)
    expected_df = slots.withColumns(
        {metric: F.col(metric) * 2 for metric in SLOT_METRICS}
    )
    assert_same_rows(compute_slot_statistics(odd, runs=doubled_flow_df), expected_df)
