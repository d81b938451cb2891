"""Test that skew-safe operations match their standard equivalents and distribute the workload."""

import random
import statistics
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from soilbreath.scale import medians, ordering, ranges, salting, scratch
from soilbreath.scale.components import connected_components
from tests.comparing import assert_same_rows


def build_group_window():
    return Window.partitionBy("key").orderBy("position")


@pytest.fixture(scope="module")
def rows(salting_spark):
    """Return single-row, single-block, multi-block and one-row-per-block groups with some nulls."""
    rng = random.Random(3)
    positions_by_key = {
        1: [5],
        2: range(50),
        3: range(-90_000, 90_000, 700),
        4: range(0, 2**62, 2**57),
    }
    data = [
        (key, position, rng.choice([None, None, rng.random()]))
        for key, positions in positions_by_key.items()
        for position in positions
    ]
    schema = "key BIGINT, position BIGINT, value DOUBLE"
    return scratch.materialize(salting_spark.createDataFrame(data, schema))


def test_with_previous_matches_lag(rows):
    assert_same_rows(
        ordering.with_previous(rows, ["key"], "position", ["value"]),
        rows.withColumn("previous_value", F.lag("value").over(build_group_window())),
    )


def test_with_preceding_aggregates_matches_cumulative_window(rows):
    preceding_window = build_group_window().rowsBetween(Window.unboundedPreceding, -1)
    value = F.col("value")
    assert_same_rows(
        ordering.with_preceding_aggregates(
            rows, ["key"], "position", a=(F.sum, value), b=(F.max, value)
        ),
        rows.withColumns(
            {
                "a": F.sum(value).over(preceding_window),
                "b": F.max(value).over(preceding_window),
            }
        ),
    )


def test_with_row_number_matches_row_number(rows):
    assert_same_rows(
        ordering.with_row_number(rows, ["key"], "position"),
        rows.withColumn(
            "row_no", F.row_number().over(build_group_window()).cast("long")
        ),
    )


def test_with_neighbours_skips_nulls_across_blocks(rows):
    result_df = ordering.with_neighbours(rows, ["key"], "position", F.col("value"))
    prev_value = F.last("value", True).over(
        build_group_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    next_value = F.first("value", True).over(
        build_group_window().rowsBetween(1, Window.unboundedFollowing)
    )
    assert_same_rows(
        result_df.withColumns(
            {"before": F.col("before.value"), "after": F.col("after.value")}
        ),
        rows.withColumns({"before": prev_value, "after": next_value}),
    )


def test_merge_intervals_handles_intervals_spanning_blocks(spark):
    intervals = [
        (0, 10),
        (0, 2),
        (0, 2),
        (3, 4),
        (10, 11),
        (13, 13),
        (13, 13),
        (20, 30),
        (21, 22),
    ]
    data = [(1, start * 9000, end * 9000, 1) for start, end in intervals]
    df = spark.createDataFrame(data, "key INT, start BIGINT, end BIGINT, n BIGINT")
    merged_df = ordering.merge_intervals(
        df, ["key"], "start", lambda end, start: start <= end
    )
    actual = sorted((r.start // 9000, r.end // 9000, r.n) for r in merged_df.collect())
    assert actual == [(0, 11, 5), (13, 13, 2), (20, 30, 2)]


def test_explode_range_covers_long_short_and_empty_ranges(spark):
    bounds_df = spark.createDataFrame(
        [(-5, 50_000), (7, 7), (3, 2)], "a BIGINT, b BIGINT"
    )
    numbers = ranges.explode_range(bounds_df, F.col("a"), F.col("b"), "i").toArrow()[
        "i"
    ]
    assert sorted(numbers.to_pylist()) == sorted([*range(-5, 50_001), 7])


@pytest.mark.parametrize(
    "ids", [[], [4], [-(2**63), 2**53 + 1, 2**62 + 1, 2**63 - 1], range(99)]
)
def test_balanced_range_filters_select_each_row_once(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id BIGINT")
    partitions = [
        df.filter(predicate).collect()
        for predicate in ranges.balanced_range_filters(df, "id", 3)
    ]
    assert [row.id for partition in partitions for row in partition] == list(ids)
    assert all(len(partition) <= len(ids) / 3 + 2 for partition in partitions)


@pytest.mark.parametrize("n_ids", [0, 3, 500])
def test_filter_by_ids_matches_inner_join(rows, n_ids):
    ids_df = rows.sparkSession.range(n_ids).toDF("key")
    assert_same_rows(
        salting.filter_by_ids(rows, ids_df, "position"), rows.join(ids_df, "key")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(rows, how):
    lookup_df = rows.sparkSession.createDataFrame(
        [(1, 10), (3, 30), (4, 40), (9, 90)], ["key", "x"]
    )
    assert not salting.fits_broadcast(lookup_df)
    assert_same_rows(
        salting.join_lookup(rows, lookup_df, ["key"], "position", how),
        rows.join(lookup_df, "key", how),
    )


def test_broadcast_requires_known_small_size(spark):
    assert salting.fits_broadcast(spark.range(10))
    assert not salting.fits_broadcast(spark.range(10**9))


def test_broadcast_check_uses_uncompressed_lookup_size(spark):
    compressible_df = spark.range(20_000).withColumn(
        "names", F.array_repeat(F.lit("x" * 100), 10)
    )
    assert not salting.fits_broadcast(scratch.materialize_lookup(compressible_df))
    assert salting.fits_broadcast(
        scratch.materialize_lookup(compressible_df.filter("id < 100"))
    )


@pytest.mark.parametrize(
    "n_rows, column",
    [(21_000_000, "id DIV 1000000"), (20_000, "array_repeat('x', 1000)")],
)
def test_compressed_table_size_is_measured_before_broadcast(spark, n_rows, column):
    compressed_df = scratch.materialize(
        spark.range(n_rows).selectExpr(f"{column} AS key")
    )
    assert (
        sum(
            Path(urlparse(file).path).stat().st_size
            for file in compressed_df.inputFiles()
        )
        < 1e6
    )
    assert not salting.fits_broadcast(compressed_df)
    assert salting.fits_broadcast(scratch.materialize(compressed_df.limit(100)))


@pytest.mark.parametrize("n_entries, broadcast", [(3, True), (10_001, False)])
def test_catalogue_of_unknown_size_is_counted_before_broadcast(
    rows, capsys, n_entries, broadcast
):
    catalogue_df = rows.sparkSession.createDataFrame(
        [(i,) for i in range(n_entries)], "key BIGINT"
    )
    salting.join_catalogue(rows, catalogue_df, "key").explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcast


def test_with_group_aggregates_matches_window_aggregate(rows):
    assert_same_rows(
        salting.with_group_aggregates(
            rows, ["key"], "position", total=(F.sum, F.col("value"))
        ),
        rows.withColumn("total", F.sum("value").over(Window.partitionBy("key"))),
    )


@pytest.mark.parametrize("limit", [4, 10_000])
def test_medians_are_exact_for_small_and_large_groups(spark, limit):
    rng = random.Random(5)
    groups = {
        "one": [2.5],
        "odd": [rng.gauss(0, 1) for _ in range(1001)],
        "even": [rng.expovariate(1) for _ in range(600)],
        "tied": [float(rng.randrange(3)) for _ in range(500)],
        "halves": [0.0] * 100 + [10.0] * 100,
    }
    data = [
        (key, i, value)
        for key, values in groups.items()
        for i, value in enumerate(values)
    ]
    df = scratch.materialize(spark.createDataFrame(data, ["key", "position", "value"]))
    robust_stats = medians.compute_robust_stats(df, ["key"], limit)
    assert (robust_stats.large_rows is None) == (limit > 1001)

    expected_medians = {
        key: statistics.median(values) for key, values in groups.items()
    }
    expected_mads = {
        k: statistics.median(abs(v - expected_medians[k]) for v in groups[k])
        for k in groups
    }
    assert {
        r.key: (r.n_values, r.median, r.mad) for r in robust_stats.all.collect()
    } == {
        key: (len(values), expected_medians[key], expected_mads[key])
        for key, values in groups.items()
    }


def test_connected_components_on_permuted_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(10, 40), 30)
    pairs = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(50, 60))]
    edges_df = spark.createDataFrame(
        [*pairs, *(pair[::-1] for pair in pairs)], ["node", "other"]
    )
    actual = {
        row.node: row.component for row in connected_components(edges_df).collect()
    }
    assert actual == dict.fromkeys(chain, 10) | dict.fromkeys([99, *range(50, 60)], 50)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    unrelated_file = Path(tmp_path, "bystander")
    unrelated_file.touch()
    with scratch.scratch_scope(session):
        files = scratch.materialize(session.range(3)).inputFiles()
        assert files and all(str(tmp_path) in file for file in files)
    assert list(tmp_path.iterdir()) == [unrelated_file]


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
