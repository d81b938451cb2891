"""End-to-end tests for batch jobs on synthetic logs."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from soilbreath.jobs.slots import SlotStore
from soilbreath.operators.feed import is_late
from soilbreath.plans import FeedPlan
from soilbreath.queries import feed, settings
from soilbreath.sources.stored_table import StoredTable
from tests.comparing import assert_same_rows, run_sql_definition
from tests.made_up import config_text, write_text_files, make_log_lines, run, table

LONG_STEM = "2025_11_08_" + "north_field_" * 8


def read_stored_table(spark, folder, name):
    return StoredTable(spark, f"{folder}/{name}").read()


def list_files(folder):
    return sorted(path for path in Path(folder).rglob("*") if path.is_file())


@pytest.fixture(scope="module")
def log_folder(odd, tmp_path_factory):
    return write_text_files(odd["log_lines"], tmp_path_factory.mktemp("logs"))


@pytest.fixture
def awkward_folder(tmp_path):
    for name in ["_x.log", "2.gz", "a/1.csv", "b/1.csv", f"{LONG_STEM}.dat"]:
        (tmp_path / "logs" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "logs" / name).write_text("\n".join(make_log_lines()))
    (tmp_path / "logs/empty.log").touch()
    return str(tmp_path / "logs")


def test_only_runs_with_changed_settings_are_recomputed(odd, tmp_path):
    result_df = feed.reprocess_changed_runs(odd.spark, odd.folder, str(tmp_path))
    merged_df = settings.merge_run_settings(odd.spark, odd.folder, n_batches=1)
    full_refresh_df = (
        FeedPlan.of(odd["readings"], merged_df).flux(odd["gas_masses"]).slot_statistics
    )
    assert_same_rows(
        result_df,
        full_refresh_df.withColumn("recomputed", F.col("run_id").isin(1, 6, 17)),
    )

    files_before = list_files(tmp_path)
    SlotStore(str(tmp_path), odd["gas_masses"]).apply_settings(
        odd["readings"], merged_df
    )
    assert list_files(tmp_path) == files_before


def test_merging_late_readings_is_idempotent(odd, tmp_path):
    feed.merge_late_readings(odd.spark, odd.folder, str(tmp_path))
    store = SlotStore(str(tmp_path), odd["gas_masses"])
    remerged_df = store.merge_readings(
        odd["readings"], odd["readings"].filter(is_late())
    )
    assert_same_rows(
        remerged_df.drop("recomputed"), run_sql_definition(odd, "slot_statistics")
    )
    assert {row.recomputed for row in remerged_df.collect()} == {True, False}
