"""Check that streaming jobs match the batch results regardless of input order or failures."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from soilbreath import streaming
from soilbreath.plans import FeedPlan
from soilbreath.scale.scratch import materialize
from soilbreath.sources.archive import Archive
from soilbreath.sources.stored_table import StoredTable
from soilbreath.streaming import schedule
from tests.comparing import assert_same_rows, run_sql_definition
from tests.made_up import make_log_lines, make_reading, run, table

# Maps each job class to its required archive tables and the SQL definition of its expected result.
JOBS = {
    streaming.StandardizedReadings: ([], "timed_concentrations"),
    streaming.ConcentrationWindows: ([], "concentration_windows"),
    streaming.MeasuringSessions: ([], "measuring_sessions"),
    streaming.RunStatusBoard: (["runs"], "run_status"),
    streaming.LiveSlotStatistics: (["runs", "gas_masses"], "slot_statistics"),
    streaming.GrowingLogs: (["gas_headers"], "standardized_lines"),
}


class FailingAfterCommit(StoredTable):
    """Fails a micro-batch after its results are committed but before progress is checkpointed."""

    def append(self, *args):
        super().append(*args)
        raise OSError("failure made up for the test")

    def replace(self, *args):
        super().replace(*args)
        raise OSError("failure made up for the test")


class StreamingJobHarness:
    """Writes rows to an input directory and starts a new job instance to process each write."""

    def __init__(self, spark, folder, kind, *tables):
        self.inbox = folder / "inbox"
        self._new_job = lambda: kind(spark, str(folder / "out"), *tables)

    def deliver(self, df, fail=False):
        df.write.mode("append").parquet(str(self.inbox))
        return self.catch_up(fail)

    def catch_up(self, fail=False):
        job = self._new_job()
        if fail:
            job.results = FailingAfterCommit(job.spark, job.results.path)
        with (
            pytest.raises(StreamingQueryException, match="made up")
            if fail
            else nullcontext()
        ):
            job.start(job.watch(str(self.inbox)), state_partitions=2).awaitTermination()
        return job


def feed_scrambled(archive, folder, kind):
    harness = StreamingJobHarness(
        archive.spark, folder, kind, *[archive[name] for name in JOBS[kind][0]]
    )
    # Random assignment also spreads duplicate readings across batches.
    assigned_df = archive[kind.input_table].withColumn(
        "delivery", (F.rand(1) * 3).cast("int")
    )
    input_df = materialize(assigned_df)
    for batch_index in range(3):
        job = harness.deliver(
            input_df.filter(f"delivery = {batch_index}").drop("delivery"),
            fail=batch_index == 1,
        )
    return job


@pytest.fixture(scope="module")
def scrambled(odd, tmp_path_factory):
    """Run all jobs on out-of-order input, concurrently because planning dominates small batches."""
    with ThreadPoolExecutor(len(JOBS)) as pool:
        yield {
            kind: pool.submit(
                feed_scrambled,
                Archive(odd.spark.newSession(), odd.folder),
                tmp_path_factory.mktemp("stream"),
                kind,
            )
            for kind in JOBS
        }


@pytest.mark.parametrize("kind", JOBS)
def test_matches_sql_after_out_of_order_input_and_mid_batch_failure(
    odd, scrambled, kind
):
    assert_same_rows(
        scrambled[kind].result().read(), run_sql_definition(odd, JOBS[kind][1])
    )


def test_null_timestamp_readings_are_quarantined_once(odd, scrambled):
    quarantine = scrambled[streaming.StandardizedReadings].result().table("untimed")
    assert_same_rows(
        quarantine.read(), odd["readings"].filter("datetime IS NULL").distinct()
    )


def test_live_slot_statistics_match_sql_for_in_order_readings(odd, tmp_path):
    kind = streaming.LiveSlotStatistics
    harness = StreamingJobHarness(
        odd.spark, tmp_path, kind, odd["runs"], odd["gas_masses"]
    )
    position = F.col("seq") / F.pow(3001, F.col("run_id") % 2)
    for batch_filter in (
        position < 45,
        (position >= 45) & (position < 100),
        position >= 100,
    ):
        job = harness.deliver(odd["readings"].filter(batch_filter))
    assert_same_rows(job.read(), run_sql_definition(odd, "slot_statistics"))


def test_batch_rewrites_only_affected_cycles(odd, tmp_path):
    spark = odd.spark
    runs = table(spark, "runs", [run(1, total_cycles=9), run(2, total_cycles=9)])
    harness = StreamingJobHarness(
        spark, tmp_path, streaming.LiveSlotStatistics, runs, odd["gas_masses"]
    )
    initial_readings = [
        make_reading(run_id, i, i, no_ppm=float(i))
        for run_id in (1, 2)
        for i in range(23)
    ]
    harness.deliver(table(spark, "readings", initial_readings))
    job = harness.deliver(
        table(spark, "readings", [make_reading(1, 23, 23, no_ppm=1.0)])
    )
    rewritten_df = job.results.last_added().select("run_id", "cycle", "n_rows")
    assert list(map(tuple, rewritten_df.collect())) == [(1, 4, 2)]
    assert job.read().count() == 8


def test_single_reading_after_long_overrun_reprocesses_few_rows(
    odd, tmp_path, monkeypatch
):
    spark, row_counts = odd.spark, []
    runs = table(spark, "runs", [run(1)])
    harness = StreamingJobHarness(
        spark, tmp_path, streaming.LiveSlotStatistics, runs, odd["gas_masses"]
    )
    readings = table(
        spark, "readings", (make_reading(1, i, i, no_ppm=i % 7) for i in range(100_001))
    )
    harness.deliver(readings.filter("seq < 100000"))

    def feed_plan_spy(df, facts):
        row_counts.append(df.count())
        return FeedPlan(df, facts)

    monkeypatch.setattr(schedule, "FeedPlan", feed_plan_spy)
    job = harness.deliver(readings.filter("seq = 100000"))
    assert row_counts == [3]
    batch_plan = FeedPlan.of(readings, runs).flux(odd["gas_masses"])
    assert_same_rows(job.read(), batch_plan.slot_statistics)


def test_batch_rewrites_only_affected_windows(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, streaming.ConcentrationWindows)
    harness.deliver(
        table(spark, "readings", [make_reading(1, i, i, no_ppm=1.0) for i in range(95)])
    )
    second_batch = [
        make_reading(1, 3, 3, no_ppm=1.0),
        make_reading(1, 95, 95, no_ppm=7.0),
    ]
    job = harness.deliver(table(spark, "readings", second_batch))
    [window] = job.results.last_added().collect()
    assert window.n_values == 6
    assert window.mean_concentration == pytest.approx(
        2 * window.min_concentration, rel=1e-9
    )
    assert job.read().count() == 10


def test_appended_log_lines_are_processed_incrementally(odd, tmp_path):
    harness = StreamingJobHarness(
        odd.spark, tmp_path, streaming.GrowingLogs, odd["gas_headers"]
    )
    position = F.col("line_no") / F.pow(3001, F.col("run_id") % 3)
    # The second batch boundary coincides with midnight in one log and an outage in another.
    for batch_filter in (position < 28, position.between(28, 30), position > 30):
        job = harness.deliver(odd["log_lines"].filter(batch_filter))
    assert_same_rows(job.read(), run_sql_definition(odd, "standardized_lines"))

    rewritten_df = (
        job.results.last_added().filter(position <= 30).select("run_id").distinct()
    )
    month_first_run_id = 104
    assert {row.run_id for row in rewritten_df.collect()} == {month_first_run_id}


@pytest.mark.parametrize("together", [True, False])
def test_logs_with_duplicate_run_ids_are_excluded_regardless_of_batching(
    spark, tmp_path, together
):
    harness = StreamingJobHarness(
        spark, tmp_path, streaming.FinishedLogs, table(spark, "runs", [run(1), run(2)])
    )
    (harness.inbox / "a").mkdir(parents=True)
    (harness.inbox / "4.csv").touch()
    first_batch = ["1.dat", "3.csv"]
    second_batch = ["1.csv", "2.gz", "a/3.csv"]
    for file_names in (
        [first_batch + second_batch] if together else [first_batch, second_batch]
    ):
        for file_name in [*file_names, "_5.csv"]:
            (harness.inbox / file_name).write_text("\n".join(make_log_lines()))
        job = harness.catch_up()

    slots = sorted(job.read().select("run_id", "cycle", "gas").collect())
    assert slots == [(2, cycle, gas) for cycle in (1, 2) for gas in ("CO2", "NO")]
    assert job.table("quarantine").read().isEmpty()
    duplicate_errors = dict.fromkeys(["1.csv", "1.dat", "3.csv"], "duplicate_run_id")
    errors_by_file = dict(
        job.account_for(str(harness.inbox)).select("file_name", "error").collect()
    )
    assert errors_by_file == duplicate_errors | {
        "2.gz": None,
        "4.csv": "empty_or_new",
        "_5.csv": "hidden_name",
    }
