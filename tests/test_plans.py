"""Tests for physical query plans and task-level data skew on very large runs."""

import re
from collections import defaultdict

import pytest

from soilbreath.jobs.backfill import Backfill
from soilbreath.operators import layout, statistics
from soilbreath.queries import analysis, feed, inputs, logs, quality
from tests.event_log import run_workload


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        feed.gas_flux,
        logs.coerce_readings,
        analysis.align_analysers,
        quality.overlapping_runs,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(small, plan_of, query):
    plan = plan_of(query(small.spark, small.folder))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_discard_settling_prunes_gas_columns_and_pushes_down_filter(small, plan_of):
    plan = plan_of(feed.discard_settling(small.spark, small.folder))
    assert "ReadSchema: struct<run_id:bigint,seq:bigint,datetime:timestamp_ntz>" in plan
    assert "_ppm" not in plan
    assert "IsNotNull(datetime)" in plan


def test_unaggregated_fluxes_are_not_shuffled(small, plan_of):
    plan = plan_of(
        statistics.flux_moments(inputs.flux_plan(small.spark, small.folder).fluxes)
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert not any(" flux#" in columns for columns in shuffle_inputs)
    assert len(shuffle_inputs) <= 5


@pytest.mark.parametrize("session", ["spark", "salting_spark"])
def test_readings_are_shuffled_once_with_or_without_broadcasts(
    request, odd, plan_of, session
):
    plan = plan_of(feed.gas_flux(request.getfixturevalue(session), odd.folder))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert sum("co2_ppm" in columns for columns in shuffle_inputs) == 1
    assert "valueSet" not in plan


def test_separator_detection_limits_lines_before_shuffle(small, plan_of):
    assert "row_number(), 101, Partial" in plan_of(
        layout.detect_separators(small["log_lines"])
    )


def test_separator_detection_does_not_parse_timestamps(odd, plan_of):
    plan = plan_of(logs.log_separators(odd.spark, odd.folder))
    assert "log_lines.parquet" in plan
    assert "timestamp" not in plan


def test_wide_report_is_projection_only(odd, plan_of):
    plan = plan_of(feed.wide_report(odd.spark, odd.folder)).partition("Subqueries")[0]
    assert not re.search("Aggregate|Exchange|Generate", plan)


def test_backfill_batch_uses_partition_pruning(odd, plan_of, tmp_path):
    tables = [odd[name] for name in ("log_lines", "runs", "gas_headers", "gas_masses")]
    plan = plan_of(next(Backfill(*tables, str(tmp_path)).pending_batches(12)).lines)
    assert re.search(r"PartitionFilters: .*batch#\d+L = \d+", plan)
    assert "log_lines.parquet" not in plan


def test_large_run_does_not_cause_task_skew(tmp_path):
    row_counts_by_stage = defaultdict(list)
    for task in run_workload("tests.skewed_load", tmp_path):
        row_counts_by_stage[task.stage].append(task.rows_fetched)
    large_stages = [
        counts for counts in row_counts_by_stage.values() if sum(counts) > 10_000
    ]
    assert len(large_stages) >= 10
    assert max(max(counts) / sum(counts) for counts in large_stages) < 0.25
