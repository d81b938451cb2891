"""Scalability tests for file listing, sorting, shuffling and materialization."""

import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from soilbreath.jobs.backfill import Backfill
from soilbreath.models.settling_curves import settling_time_constants
from soilbreath.operators import schedule
from soilbreath.operators.feed import GAS_COLUMNS
from soilbreath.plans import flux
from soilbreath.quality.feed import stuck_channels
from soilbreath.queries import inputs
from soilbreath.scale import salting, scratch
from soilbreath.session import shared_default
from soilbreath.sources import text_reader
from soilbreath.streaming import FinishedLogs, LiveSlotStatistics


@pytest.fixture
def stored_plans(monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of each intermediate DataFrame materialized during the test."""
    plans = []
    original_write = scratch.write_splittable

    def explain_and_write(df, *args):
        df.explain("formatted")
        plans.append(capsys.readouterr().out)
        original_write(df, *args)

    monkeypatch.setattr(scratch, "write_splittable", explain_and_write)
    return plans


def extract_shuffled_columns(plans: list[str]) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))


def test_file_stream_reads_all_lines_with_one_source_and_few_tasks(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    lines_by_run = {}
    task_counts = []
    n_cores = spark.sparkContext.defaultParallelism
    (input_dir / "site [a]{b}").mkdir(parents=True)
    long_log = [f"{line_no},{'x' * 1000}" for line_no in range(4500)]
    (input_dir / "site [a]{b}" / "1.csv").write_text("\n".join(long_log))
    (input_dir / "2.csv").write_bytes("a\r\né\r\n".encode())
    short_logs = {run_id: ["b"] for run_id in range(3, 3 + 64 * n_cores)}
    for run_id in short_logs:
        (input_dir / f"{run_id}.csv").write_text("b")

    def collect_batch(batch_df, _):
        task_counts.append(batch_df.rdd.getNumPartitions())
        lines_df = text_reader.materialize_file_batch(spark, batch_df, "run_id").lines
        for run_id, _, text in sorted(lines_df.collect()):
            lines_by_run.setdefault(run_id, []).append(text)

    stream_df = FinishedLogs(spark, str(tmp_path), spark.range(0)).watch(str(input_dir))
    assert stream_df.sparkSession is spark
    writer = stream_df.writeStream.foreachBatch(collect_batch)
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()
    assert len(query.lastProgress["sources"]) == 1
    assert lines_by_run == {1: long_log, 2: ["a", "é"], **short_logs}
    assert max(task_counts) < 4 * n_cores


def test_file_path_is_stored_once_per_file(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a\nb\nc\n")
    lines_df = text_reader.read_folder(spark, str(tmp_path), "run_id").lines
    assert sorted(lines_df.collect()) == [(1, 0, "a"), (1, 1, "b"), (1, 2, "c")]
    data_files = [file for file in lines_df.inputFiles() if "kind=listed" not in file]
    assert spark.read.parquet(*data_files).filter("file_path IS NOT NULL").count() == 1


def test_report_row_selection_and_statistics_use_one_shuffle(
    salting_spark, fleet, monkeypatch, capsys
):
    captured_dfs = []
    original_materialize = flux.materialize
    monkeypatch.setattr(
        flux,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    assert not inputs.flux_plan(salting_spark, fleet.folder).shown.isEmpty()
    captured_dfs[-1].explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*co2_ppm", capsys.readouterr().out)) == 1
    )


def test_settling_curves_aggregate_without_shuffling_unpivoted_rows(
    fleet, stored_plans
):
    marked_df = inputs.feed_plan(fleet.spark, fleet.folder).marked
    assert not settling_time_constants(marked_df).isEmpty()
    shuffled_columns = extract_shuffled_columns(stored_plans)
    assert any(" t#" in columns for columns in shuffled_columns)
    assert not any(
        " t#" in columns and " gas#" in columns for columns in shuffled_columns
    )


def test_partition_count_scales_with_input_size(spark, capsys):
    salting.repartition_by_input_size(spark.range(1000 << 19), ["id"]).explain()
    assert re.search(r"hashpartitioning\(id#\d+L, 1000\)", capsys.readouterr().out)


def test_partitioned_materialization_avoids_sort(spark, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    conf_values = []
    original_write = scratch.write_splittable
    monkeypatch.setattr(
        scratch,
        "write_splittable",
        lambda *args: conf_values.append(spark.conf.get(conf_key))
        or original_write(*args),
    )
    df = spark.range(200, numPartitions=1).selectExpr("id", "id % 20 AS part")
    assert (
        sorted(scratch.materialize(df, partition_by="part").collect()) == df.collect()
    )
    assert int(conf_values[0]) > 1
    assert spark.conf.get(conf_key, None) is None


def test_shared_default_stays_set_until_last_context_exits(spark):
    first_ctx, second_ctx = (
        shared_default(spark, "soilbreath.example", "on") for _ in range(2)
    )
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert spark.conf.get("soilbreath.example") == "on"
    assert spark.conf.get("soilbreath.example", None) is None


def test_salted_join_uses_shuffled_hash_join(salting_spark, capsys):
    salted_df = salting.with_salt(
        salting_spark.range(99).selectExpr("id % 9 AS run_id", "id"), "id"
    )
    runs_df = salting_spark.range(9).toDF("run_id")
    salting.partition_and_join(salted_df, runs_df, ["run_id"], salted_df).explain()
    assert re.search(r"ShuffledHashJoin \[run_id#\d+L, _salt", capsys.readouterr().out)


def test_backfill_batches_without_shuffle_and_writes_results_once(
    odd, stored_plans, tmp_path
):
    tables = [odd[name] for name in ("log_lines", "runs", "gas_headers", "gas_masses")]
    backfill = Backfill(*tables, str(tmp_path))
    batch = next(backfill.pending_batches(2))
    assert not extract_shuffled_columns(stored_plans)
    backfill.write(batch)
    assert not backfill.results.read().isEmpty()
    assert not any("figures#" in plan and "fluxes#" in plan for plan in stored_plans)


def test_live_slot_statistics_skip_second_pass_for_short_runs(
    fleet, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        schedule, "start_notices", lambda _: pytest.fail("a second pass")
    )
    job = LiveSlotStatistics(
        fleet.spark, str(tmp_path), fleet["runs"], fleet["gas_masses"]
    )
    job.apply(
        fleet["readings"].drop("received_at").filter("seq BETWEEN 0 AND 999"), "batch0"
    )
    assert not job.read().isEmpty()


def test_stuck_channels_finds_streaks_across_blocks_in_one_shuffle(spark, stored_plans):
    co2_by_seq = {
        0: 1.0,
        1: 2.0,
        16_383: 2.0,
        16_384: None,
        40_000: 2.0,
        90_000: 2.0,
        90_001: 3.0,
    }
    df = spark.createDataFrame([*co2_by_seq.items()] * 2, "seq BIGINT, co2_ppm DOUBLE")
    null_columns = {
        name: F.lit(None).cast("double") for name in GAS_COLUMNS if name != "co2_ppm"
    }
    streaks_df = stuck_channels(
        df.withColumns({"run_id": F.col("seq") * 0 + 7, **null_columns})
    )
    assert streaks_df.collect() == [(7, "CO2", 1, 90_000, 4, 2.0)]
    [plan] = stored_plans
    assert "SortAggregate" not in plan
    assert not any(
        "valueSet" in columns for columns in extract_shuffled_columns([plan])
    )
