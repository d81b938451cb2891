"""Validate results with no SQL definition against brute-force solutions or held-out ground truth."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from soilbreath.analysis.robust import robust_slot_means
from soilbreath.jobs.faults import score_with_saved_model, train_and_score
from soilbreath.models import (
    clusters,
    gap_filling,
    offsets,
    phases,
    schedules,
    settling_curves,
)
from soilbreath.operators.feed import GAS_COLUMNS
from soilbreath.operators.schedule import SLOT_KEY
from soilbreath.operators.statistics import SERIES_KEY, SLOT_GAS_KEY
from soilbreath.queries import analysis, inputs, models
from soilbreath.scale.scratch import materialize
from soilbreath.sources.stored_table import StoredTable
from tests.comparing import assert_same_rows, run_sql_definition
from tests.made_up import timestamp_at, make_reading, run, table


@pytest.fixture(params=["fleet", "medium"])
def learnable(request):
    return request.getfixturevalue(request.param)


def run_definition_as_pandas(archive, name) -> pd.DataFrame:
    return run_sql_definition(archive, name).to_pandas()


def create_slots_df(spark, series: dict[int, list[float | None]]):
    data = [
        (run_id, cycle, 2, "NO", timestamp_at(cycle), value)
        for run_id, values in series.items()
        for cycle, value in enumerate(values, 1)
    ]
    columns = "gas STRING, first_datetime TIMESTAMP_NTZ, flux_corrected_avg DOUBLE"
    schema = f"run_id BIGINT, cycle BIGINT, sample BIGINT, {columns}"
    return materialize(spark.createDataFrame(data, schema))


def huber_by_bisection(values: np.ndarray) -> tuple[float, float, float]:
    median = np.median(values)
    scale = 1.4826 * np.median(np.abs(values - median))
    low, high = (values.min(), values.max()) if scale else (median, median)
    for _ in range(80):
        mid = (low + high) / 2
        too_low = np.clip(values - mid, -1.345 * scale, 1.345 * scale).sum() > 0
        low, high = (mid, high) if too_low else (low, mid)
    return median, scale, low


@pytest.mark.parametrize("limit", [40, 10_000])
def test_robust_means_match_bisection_reference(odd, limit):
    groups = (
        run_definition_as_pandas(odd, "blank_correction")
        .dropna()
        .groupby(SLOT_GAS_KEY)
        .flux_corrected
    )
    assert groups.size().max() > 40
    plan = inputs.flux_plan(odd.spark, odd.folder).store_readings()
    result_df = robust_slot_means(plan.fluxes, plan.blank_means, limit)
    assert {row[:4]: row[4:] for row in result_df.collect()} == {
        key: pytest.approx(
            (len(x), *huber_by_bisection(x.to_numpy())), rel=1e-8, abs=1e-8
        )
        for key, x in groups
    }


def find_phases_brute_force(
    cycles: list[int], values: np.ndarray, penalty=None
) -> list[tuple]:
    def compute_cost(segment: np.ndarray) -> float:
        return ((segment - segment.mean()) ** 2).sum()

    n = len(values)
    if n >= 6 and np.ptp(values) > 0:
        penalty = penalty or math.log(n) * (np.diff(values) ** 2).mean()
        min_cost, split = min(
            (compute_cost(values[:k]) + compute_cost(values[k:]), k)
            for k in range(3, n - 2)
        )
        if compute_cost(values) - min_cost > penalty:
            left_phases = find_phases_brute_force(
                cycles[:split], values[:split], penalty
            )
            return left_phases + find_phases_brute_force(
                cycles[split:], values[split:], penalty
            )
    return [(cycles[0], cycles[-1], n, values.mean())]


def assert_phases(actual_df, series: pd.DataFrame):
    expected = {
        (*key, phase_no): pytest.approx(phase, abs=1e-8)
        for key, group in series.sort_values("cycle").groupby(SERIES_KEY)
        for phase_no, phase in enumerate(
            find_phases_brute_force(list(group.cycle), group.value.to_numpy()), 1
        )
    }
    assert {row[:4]: row[4:] for row in actual_df.collect()} == expected


def test_phases_match_brute_force(odd):
    assert_phases(
        models.flux_phases(odd.spark, odd.folder),
        run_definition_as_pandas(odd, "measured_slots"),
    )


@pytest.mark.parametrize("limit", [25, 10_000])
def test_detects_phases_in_long_series(spark, limit):
    rng = random.Random(4)
    levels = [0] * 30 + [9] * 8 + [5] * 8 + [20] * 14
    series = {
        1: [None if rng.random() < 0.1 else rng.gauss(level, 0.2) for level in levels],
        2: [0.1] * 40,
        3: [0.0] * 4 + [8.0] * 4 + [16.0] * 4,
        4: [1.0],
    }
    slots_df = create_slots_df(spark, series)
    values_pdf = (
        slots_df.toPandas().dropna().rename(columns={"flux_corrected_avg": "value"})
    )
    assert_phases(phases.detect_flux_phases(slots_df, limit), values_pdf)


@pytest.mark.parametrize("limit", [5, 10_000])
def test_time_constants_minimize_rss(odd, limit):
    labelled_pdf = run_definition_as_pandas(odd, "label_schedule").merge(
        odd["runs"].toPandas()
    )
    elapsed = labelled_pdf.datetime - labelled_pdf.groupby(SLOT_KEY).datetime.transform(
        "min"
    )
    points_pdf = (
        labelled_pdf.assign(t=elapsed.dt.total_seconds() / 60)
        .query("t < minutes_per_sample")
        .merge(run_definition_as_pandas(odd, "feed_values").dropna())
    )
    points_pdf = points_pdf[
        points_pdf.groupby(SLOT_GAS_KEY).t.transform("nunique") >= 4
    ]

    def compute_rss(channel_pdf: pd.DataFrame, taus: np.ndarray) -> np.ndarray:
        total = 0
        for _, slot in channel_pdf.groupby(SLOT_KEY):
            x = np.exp(-slot.t.to_numpy() / taus[:, None])
            x = x - x.mean(axis=1, keepdims=True)
            y = (slot.value - slot.value.mean()).to_numpy()
            total += ((y - x * (x @ y / (x * x).sum(axis=1))[:, None]) ** 2).sum(axis=1)
        return total

    marked_df = inputs.feed_plan(odd.spark, odd.folder).marked
    fits = {
        r[:2]: r
        for r in settling_curves.settling_time_constants(marked_df, limit).collect()
    }
    channels = points_pdf.groupby(["run_id", "gas"])
    assert fits.keys() == channels.groups.keys()
    for key, channel_pdf in channels:
        fit = fits[key]
        fitted_rss, *grid_rss = compute_rss(
            channel_pdf, np.r_[fit.tau_minutes, np.geomspace(0.1, 10, 2000)]
        )
        assert (fit.n_slots, fit.n_values) == (
            channel_pdf.groupby(SLOT_KEY).ngroups,
            len(channel_pdf),
        )
        assert fit.rss == pytest.approx(fitted_rss, rel=1e-9, abs=1e-20)
        assert fit.rss <= min(grid_rss) * 1.0001 + 1e-20
        assert 0.1 <= fit.tau_minutes <= 10
        assert fit.suggested_discard == math.ceil(3 * fit.tau_minutes)


def test_large_slot_is_fitted_without_collecting_its_points(spark, monkeypatch):
    captured_dfs = []
    original = settling_curves._as_curves
    monkeypatch.setattr(
        settling_curves,
        "_as_curves",
        lambda df: captured_dfs.append(df) or original(df),
    )
    marked_df = spark.range(300_000).selectExpr(
        *(f"1L AS {name}" for name in SLOT_KEY),
        "id AS seq",
        "1000000L AS minutes_per_sample",
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS slot_start",
        "slot_start + INTERVAL '0.001' SECOND * id AS datetime",
        "400 + 20 * exp(-id / 60000 / 1.5) + sin(id) AS co2_ppm",
        *(f"double(NULL) AS {column}" for column in GAS_COLUMNS if column != "co2_ppm"),
    )
    [fit] = settling_curves.settling_time_constants(marked_df).collect()
    assert fit[2:6] == pytest.approx((1, 300_000, 1.5, 150_000), rel=1e-3)
    assert captured_dfs[0].isEmpty()


def assert_offsets(
    actual_df, links: list[tuple[int, int, float]], tolerance: float = 1e-7
):
    ids = sorted({analyser for link in links for analyser in link[:2]})
    incidence = np.array(
        [[int(i == a) - int(i == b) for i in ids] for a, b, _ in links]
    )
    system = incidence.T @ incidence + np.eye(len(ids))
    solution = np.linalg.solve(system, incidence.T @ [link[2] for link in links])
    components = np.linalg.matrix_power(system != 0, len(ids)).argmax(axis=1)
    assert {row[0]: row[1:] for row in actual_df.collect()} == {
        analyser: pytest.approx(
            (ids[components[i]], system[i, i] - 1, solution[i]), abs=tolerance
        )
        for i, analyser in enumerate(ids)
    }


def test_offsets_match_dense_solver(odd):
    analysers = dict(odd["runs"].select("run_id", "analyser_id").collect())
    pairs = (
        run_definition_as_pandas(odd, "align_analysers")
        .query("gas == 'CO2'")
        .groupby(["run_a", "run_b"])
    )
    links = [
        (analysers[a], analysers[b], d)
        for (a, b), d in pairs.difference.median().items()
    ]
    links = [(a, b, d) for a, b, d in links if None not in (a, b) and a != b]
    assert_offsets(models.analyser_offsets(odd.spark, odd.folder), links)


def create_links_df(spark, links: list[tuple[int, int, float]]):
    return spark.createDataFrame(
        links, "analyser_a LONG, analyser_b LONG, median DOUBLE"
    )


def test_offsets_without_broadcasts(salting_spark):
    links = [(9, 3, 1.0), (3, 9, -2.0), (3, 7, 4.0), (7, 1, -1.5), (20, 21, 6.0)]
    assert_offsets(offsets.solve_offsets(create_links_df(salting_spark, links)), links)


def test_offsets_scale_to_hundreds_of_analysers(spark):
    rng = random.Random(6)
    links = [(*rng.sample(range(400), 2), rng.gauss(0, 20)) for _ in range(900)]
    assert_offsets(
        offsets.solve_offsets(create_links_df(spark, links), 1e-4), links, 1e-4
    )


def test_solver_handles_empty_input_and_raises_on_non_convergence(spark):
    assert offsets.solve_offsets(create_links_df(spark, [])).isEmpty()
    with pytest.raises(offsets.ConvergenceError):
        offsets.solve_offsets(create_links_df(spark, [(1, 2, math.inf)]))


def test_fault_model_achieves_and_reports_high_holdout_auc(learnable, tmp_path):
    scores_df = models.faulty_slot_classifier(
        learnable.spark, learnable.folder, str(tmp_path)
    )
    labels_df = learnable["slot_reviews"].toDF(*SLOT_KEY, "faulty", "held_out")
    holdout_pdf = (
        scores_df.join(labels_df, SLOT_KEY)
        .where("held_out AND faulty IS NOT NULL")
        .toPandas()
    )
    pos_scores, neg_scores = (
        holdout_pdf[holdout_pdf.faulty == label].fault_score.values
        for label in (True, False)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    metrics = (
        StoredTable(learnable.spark, f"{tmp_path}/fault_model_quality").read().first()
    )
    assert auc > 0.85
    assert set(holdout_pdf.fold) == {"test"}
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)
    assert (metrics.n_faulty, metrics.n_sound) == (len(pos_scores), len(neg_scores))


def test_fault_model_is_reloadable_and_ignores_holdout_labels(fleet, tmp_path):
    feed_plan = inputs.feed_plan(fleet.spark, fleet.folder)
    scores_df = train_and_score(feed_plan, fleet["slot_reviews"], str(tmp_path))
    assert_same_rows(
        score_with_saved_model(feed_plan, str(tmp_path)), scores_df.drop("fold")
    )
    flipped_df = fleet["slot_reviews"].withColumn(
        "faulty", F.col("faulty") != F.col("held_out")
    )
    assert_same_rows(train_and_score(feed_plan, flipped_df, str(tmp_path)), scores_df)


def test_fault_score_defaults_to_one_half_without_labels(odd):
    scores = models.faulty_slot_classifier(odd.spark, odd.folder).collect()
    assert {row[:3] for row in scores} == run_definition_as_pandas(
        odd, "label_schedule"
    ).groupby(SLOT_KEY).groups.keys()
    assert {row[3:] for row in scores} == {("none", 0.5)}


def test_curve_clusters_are_compact_and_converged(odd):
    expected_shapes = {}
    for key, group in (
        run_definition_as_pandas(odd, "measured_slots")
        .sort_values("cycle")
        .groupby(SERIES_KEY)
    ):
        means = (
            group.groupby(4 * np.arange(len(group)) // len(group))
            .value.mean()
            .to_numpy()
        )
        if len(group) >= 4 and np.ptp(means) > 0:
            expected_shapes[key] = pytest.approx(
                tuple((means - means.mean()) / means.std())
            )
    rows = models.flux_curve_clusters(odd.spark, odd.folder).collect()
    assert {row[:3]: row[3:7] for row in rows} == expected_shapes

    points = np.array([row[3:7] for row in rows])
    labels = np.array([row[7] for row in rows])
    centroids = np.array(
        [points[labels == cluster_no].mean(axis=0) for cluster_no in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        distances[np.arange(len(labels)), labels].sum()
        <= ((points - points.mean(0)) ** 2).sum() / 2
    )


@pytest.mark.parametrize("n_shapes", [0, 2, 4])
def test_few_distinct_shapes_get_one_cluster_each(spark, n_shapes):
    peaks = [0] * 50 + list(range(n_shapes)) if n_shapes else []
    series = {
        i: [float(cycle == peak) for cycle in range(4)] for i, peak in enumerate(peaks)
    }
    result_df = clusters.cluster_shapes(
        clusters.curve_shapes(create_slots_df(spark, series))
    )
    assert {row.cluster_no for row in result_df.collect()} == set(range(n_shapes))


def test_gap_estimates_outperform_mean_baseline(learnable):
    result_pdf = models.fill_flux_gaps(learnable.spark, learnable.folder).toPandas()
    observed_cycles = (
        run_definition_as_pandas(learnable, "measured_slots")
        .query("cycle >= 1")
        .groupby(SERIES_KEY)
        .cycle
    )
    spans = (observed_cycles.max() - observed_cycles.min() + 1)[
        observed_cycles.size() >= 3
    ]
    assert result_pdf.groupby(SERIES_KEY).cycle.nunique().equals(spans)
    assert (
        np.isfinite(result_pdf.estimate).all() and result_pdf["observed"].isna().any()
    )
    assert result_pdf.filled.equals(result_pdf["observed"].fillna(result_pdf.estimate))

    error_ratios = []
    for _, group in result_pdf.dropna().groupby(SERIES_KEY):
        x = group["observed"]
        if len(x) >= 6 and x.nunique() > 1:
            leave_one_out_mean = (x.sum() - x) / (len(x) - 1)
            error_ratios.append(
                (group.estimate - x).abs().sum() / (leave_one_out_mean - x).abs().sum()
            )
    assert len(error_ratios) >= 30 and np.mean(error_ratios) < 0.6


def test_gap_estimate_excludes_target_slot_value(spark):
    values = [1.0, 2.5, None, 3.0, 4.5, 4.0, 6.0]
    series = {0: values} | {
        i + 1: [*values[:i], 99.0, *values[i + 1 :]] for i in (0, 3, 6)
    }
    filled_df = gap_filling.fill_flux_gaps(
        create_slots_df(spark, series | {9: [2.0, 2.0, None, 2.0]})
    )
    estimates = {(row.run_id, row.cycle): row.estimate for row in filled_df.collect()}
    for cycle in (1, 4, 7):
        assert estimates[cycle, cycle] == pytest.approx(estimates[0, cycle])
    assert estimates[9, 3] == 2.0


def test_infers_holdout_schedules(learnable):
    is_holdout = F.col("run_id") % 3 == 0
    known_runs_df = learnable["runs"].where(~is_holdout)
    proposals_df = schedules.infer_run_schedule(learnable["readings"], known_runs_df)
    holdout_pdf = (
        proposals_df.where(is_holdout)
        .toPandas()
        .merge(run_definition_as_pandas(learnable, "valid_runs"), on="run_id")
    )
    assert set(holdout_pdf.settings) == {"missing"} and len(holdout_pdf) >= 20
    assert holdout_pdf.confidence.between(0, 1).all()
    for name in schedules.PROPOSED_COLUMNS:
        assert (
            holdout_pdf[f"{name}_x"] == holdout_pdf[f"{name}_y"]
        ).mean() >= 0.8, name


def test_infers_rare_schedule_among_twenty_thousand_runs(fleet):
    is_rare = (F.col("minutes_per_sample") == 6) & (F.col("samples_per_cycle") == 3)
    rare_ids = [row.run_id for row in fleet["runs"].where(is_rare).collect()]
    runs_df = fleet["runs"].where(~is_rare | (F.col("run_id") == rare_ids[0]))
    common_runs_df = table(
        fleet.spark, "runs", (run(i, minutes_per_sample=10) for i in range(100, 20_100))
    )
    unusable_readings = [
        make_reading(97, 0, None),
        *(make_reading(98, i, i, no_ppm=1.0) for i in range(30)),
    ]
    unusable_readings += [make_reading(99, i, i, no_ppm=float(i)) for i in range(3)]
    readings_df = fleet["readings"].union(
        table(fleet.spark, "readings", unusable_readings)
    )

    result_df = schedules.infer_run_schedule(readings_df, runs_df.union(common_runs_df))
    by_run = {row.run_id: row for row in result_df.collect()}
    assert by_run.keys() == {*range(60), 97, 98, 99}
    assert {
        (by_run[i].minutes_per_sample, by_run[i].samples_per_cycle) for i in rare_ids
    } == {(6, 3)}
    assert [by_run[i].reason for i in (97, 98, 99)] == [
        "no_signal",
        "no_signal",
        "no_known_schedule",
    ]


def test_schedule_inference_returns_one_row_per_run_without_valid_runs(fleet):
    result_df = schedules.infer_run_schedule(fleet["readings"], fleet["runs"].limit(0))
    assert result_df.groupBy("reason").count().collect() == [("no_known_schedule", 60)]


def test_approx_quantiles_are_within_rank_error(learnable):
    by_gas = (
        run_definition_as_pandas(learnable, "blank_correction")
        .dropna()
        .groupby("gas")
        .flux_corrected
    )
    rows = analysis.approx_flux_quantiles(learnable.spark, learnable.folder).collect()
    assert len(rows) == 7 * by_gas.ngroups
    for gas, pct, n, quantile in rows:
        values = by_gas.get_group(gas)
        tolerance = 1e-9 * abs(quantile)
        assert n == len(values)
        assert (values < quantile - tolerance).sum() <= (pct / 100 + 0.001) * n + 1
        assert (values <= quantile + tolerance).sum() >= (pct / 100 - 0.001) * n - 1


def test_approx_measured_minutes_is_accurate_and_idempotent(odd, tmp_path):
    readings_df = (
        odd["readings"]
        .join(odd["runs"], "run_id")
        .dropna(subset=["datetime", "analyser_id"])
    )
    exact_minutes = {}
    for row in readings_df.collect():
        site = row.site or "unknown"
        month = f"{row.datetime:%Y-%m}"
        for group in (
            ("site_month", site, month),
            ("site", site, "all"),
            ("total", "all", "all"),
        ):
            exact_minutes.setdefault(group, set()).add(
                (row.analyser_id, f"{row.datetime:%F %R}")
            )
    for _ in range(2):
        result_df = analysis.approx_measured_minutes(
            odd.spark, odd.folder, str(tmp_path)
        )
        assert {row[:3]: row[3] for row in result_df.collect()} == {
            group: pytest.approx(len(minutes), rel=0.03, abs=1)
            for group, minutes in exact_minutes.items()
        }
