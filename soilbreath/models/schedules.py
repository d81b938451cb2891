"""Infer a run's schedule and blank from its readings alone.

Runs with valid settings are used to learn the candidate schedules, the direction each gas moves
when the analyser reads the blank, and the feature weights for scoring candidates.
The slot length is selected first, followed by the samples per cycle for that length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soilbreath.functions.numbers import floor_quotient, steady_std
from soilbreath.functions.times import whole_minutes_between
from soilbreath.models.linear import fit_classifier
from soilbreath.operators.blank import MULTIPLEXED, SINGLE, mark_blanks
from soilbreath.operators.feed import GAS_COLUMNS, timed_readings
from soilbreath.operators.schedule import label_slots, run_origin
from soilbreath.operators.settings import valid_settings, validate_settings
from soilbreath.scale.ordering import with_previous
from soilbreath.scale.salting import join_lookup
from soilbreath.scale.scratch import materialize, materialize_lookup

SCHEDULE_COLUMNS = ["minutes_per_sample", "samples_per_cycle"]
PROPOSED_COLUMNS = [*SCHEDULE_COLUMNS, "blank_mode", "blank_index"]

# Approximate time to flush the previous sample's air after a switch.
_SWITCH_MINUTES = 2

# Steps below this many standard deviations are treated as equally small.
_NOISE_FLOOR = 0.05


def infer_run_schedule(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return inferred settings (`PROPOSED_COLUMNS`) and a `confidence` for each run in the feed.

    `settings` is 'valid', 'invalid' or 'missing'. `agrees` compares the proposed and stored values,
    exposing settings that pass validation but are wrong. Any schedule used by a valid run can be
    proposed. A run without a proposal has nulls and a `reason`: 'no_signal' if no gas varies from
    minute to minute, or 'no_known_schedule' if the run is shorter than every known slot.
    """
    known_settings = valid_settings(runs)
    signal = materialize(
        _blank_scores_by_minute(_clipped_z_scores(readings), known_settings)
    )
    steps = signal.filter("step IS NOT NULL")
    spans = materialize_lookup(
        steps.groupBy("run_id").agg(
            (F.max("minute") - F.min("minute") + 2).alias("span")
        )
    )
    # Only runs with a usable signal count toward popularity, but every schedule is a candidate.
    schedule_counts = materialize_lookup(
        known_settings.join(spans, "run_id", "left")
        .groupBy(SCHEDULE_COLUMNS)
        .agg(F.count("span").alias("n_runs"))
    )
    slot_lengths = _select_best_candidates(
        _score_slot_lengths(steps, _candidate_slot_lengths(spans, schedule_counts)),
        known_settings,
        SCHEDULE_COLUMNS[:1],
    )
    schedules = _select_best_candidates(
        _score_cycle_lengths(
            steps,
            join_lookup(slot_lengths, schedule_counts, SCHEDULE_COLUMNS[:1], "run_id"),
        ),
        known_settings,
        SCHEDULE_COLUMNS,
    )

    status = (
        F.when(F.col("valid"), "valid")
        .when(~F.col("valid"), "invalid")
        .otherwise("missing")
    )
    reason = F.when(F.col("span").isNull(), "no_signal").when(
        F.col("confidence").isNull(), "no_known_schedule"
    )
    proposed = F.struct(*PROPOSED_COLUMNS)
    stored_settings = validate_settings(runs).select(
        "run_id", "valid", proposed.alias("stored")
    )
    result_df = readings.select("run_id").distinct()
    for lookup_df in (
        spans,
        schedules,
        _locate_blanks(signal, schedules),
        stored_settings,
    ):
        result_df = result_df.join(lookup_df, "run_id", "left")
    return result_df.select(
        "run_id",
        status.alias("settings"),
        *PROPOSED_COLUMNS,
        "confidence",
        F.when(reason.isNull(), proposed == F.col("stored")).alias("agrees"),
        reason.alias("reason"),
    )


def _select_best_candidates(
    candidates: DataFrame, known_settings: DataFrame, setting_cols: list[str]
) -> DataFrame:
    """Select each run's most likely candidate using a classifier trained on the known settings.

    `candidates` has one row per run and candidate, with the `confidence` so far. Its other columns
    are features. The first feature breaks ties, so it sets the ranking if no model can be fitted.
    """
    candidates = materialize(candidates)
    feature_cols = candidates.drop("run_id", "confidence", *setting_cols).columns
    stored_settings = known_settings.select(
        "run_id", F.struct(*setting_cols).alias("stored")
    )
    train_df = candidates.join(stored_settings, "run_id").withColumn(
        "label", F.struct(*setting_cols) == F.col("stored")
    )
    score = fit_classifier(train_df, feature_cols, penalty=1e-4).probability()
    best = F.max(F.struct(score.alias("score"), feature_cols[0], *setting_cols))
    normalized_score = best["score"] / F.greatest(F.sum(score), F.lit(1.0))
    return materialize_lookup(
        candidates.groupBy("run_id").agg(
            *[best[name].alias(name) for name in setting_cols],
            (F.first("confidence") * normalized_score).alias("confidence"),
        )
    )


def _clipped_z_scores(readings: DataFrame) -> DataFrame:
    """Convert timed readings to z-scores per run and gas, soft-clipped to [-3, 3]."""
    timed_df = materialize(timed_readings(readings.drop("received_at")))
    run_stats = materialize_lookup(
        timed_df.groupBy("run_id").agg(
            run_origin(),
            F.array(*map(F.avg, GAS_COLUMNS)).alias("means"),
            F.array(*map(steady_std, GAS_COLUMNS)).alias("stds"),
        )
    )
    z_score_exprs = [
        f"3 * tanh(try_divide({column} - means[{i}], 3 * stds[{i}])) AS {column}"
        for i, column in enumerate(GAS_COLUMNS)
    ]
    with_stats = join_lookup(timed_df, run_stats, ["run_id"], "seq")
    return materialize(
        with_stats.selectExpr("run_id", "seq", "datetime", "origin", *z_score_exprs)
    )


def _blank_scores_by_minute(
    z_scores: DataFrame, known_settings: DataFrame
) -> DataFrame:
    """Combine all gases into one `blankness` score per run and minute, high for the blank.

    The change from the previous minute is added in two forms that damp spikes: a signed square
    root (`step`) and a log magnitude (`log_size`).
    """
    labelled = mark_blanks(
        label_slots(join_lookup(z_scores, known_settings, ["run_id"], "seq"))
    )
    blank_means = labelled.filter("is_blank").agg(*map(F.avg, GAS_COLUMNS)).first()
    # Assume a gas with no blank readings is emitted, and therefore low in the blank.
    weighted_terms = [
        f"coalesce({column} * {-1.0 if weight is None else weight}D, 0)"
        for column, weight in zip(GAS_COLUMNS, blank_means)
    ]
    non_null_flags = [f"int({column} IS NOT NULL)" for column in GAS_COLUMNS]
    blank_score = F.expr(
        f"try_divide(sum({' + '.join(weighted_terms)}), sum({' + '.join(non_null_flags)}))"
    )
    minute = whole_minutes_between(F.col("origin"), F.col("datetime"))
    minute_scores = (
        z_scores.groupBy("run_id", minute.alias("minute"))
        .agg(blank_score.alias("blankness"))
        .filter("blankness IS NOT NULL")
    )
    diff = F.col("blankness") - F.col("previous_blankness")
    return with_previous(minute_scores, ["run_id"], "minute", ["blankness"]).select(
        *minute_scores.columns,
        (F.signum(diff) * F.sqrt(F.abs(diff))).alias("step"),
        F.log(F.abs(diff) + _NOISE_FLOOR).alias("log_size"),
    )


def _candidate_slot_lengths(spans: DataFrame, schedule_counts: DataFrame) -> DataFrame:
    """Pair each run with the slot lengths that fit its span, using digit count as the join key."""
    slot_lengths = schedule_counts.groupBy("minutes_per_sample").agg(
        F.sum("n_runs").alias("n_runs")
    )
    slot_lengths = slot_lengths.withColumn("digits", F.length("minutes_per_sample"))
    exploded_spans = spans.withColumn(
        "digits", F.explode(F.sequence(F.lit(1), F.length("span")))
    )
    return join_lookup(exploded_spans, slot_lengths, ["digits"], "run_id").filter(
        "minutes_per_sample <= span"
    )


def _score_slot_lengths(steps: DataFrame, candidates: DataFrame) -> DataFrame:
    """Score slot lengths by how strongly large steps concentrate at one minute offset in the slot.

    The score is robust to trends and to missing readings at the start of a run.
    """
    candidate_key = ["run_id", "minutes_per_sample", "n_runs"]
    n = F.col("n")
    window = Window.partitionBy(candidate_key)
    excess = (
        F.col("sizes") - n * F.sum("sizes").over(window) / F.sum(n).over(window)
    ) / F.sqrt(n)
    return (
        join_lookup(steps, materialize_lookup(candidates), ["run_id"], "minute")
        .groupBy(
            *candidate_key, F.pmod("minute", "minutes_per_sample").alias("into_slot")
        )
        .agg(F.count("*").alias("n"), F.sum("log_size").alias("sizes"))
        .withColumn("excess", excess)
        .groupBy(candidate_key)
        .agg(
            F.max("excess").alias("pile_up"),
            F.max(F.when(F.col("into_slot") == 1, F.col("excess"))).alias(
                "pile_up_on_time"
            ),
            F.lit(1.0).alias("confidence"),
        )
        .withColumns(
            {
                name: _normalize_by_run_max(name)
                for name in ("pile_up", "pile_up_on_time")
            }
        )
        .withColumn("popularity", F.sqrt(_normalize_by_run_max("n_runs")))
        .drop("n_runs")
    )


def _score_cycle_lengths(steps: DataFrame, candidates: DataFrame) -> DataFrame:
    """Score cycle lengths by how well steps at the same minute offset agree in direction."""
    candidate_key = ["run_id", *SCHEDULE_COLUMNS, "n_runs", "confidence"]
    n = F.col("n")
    slot_length = F.col("minutes_per_sample")
    n_samples = F.col("samples_per_cycle")
    sample = F.pmod(floor_quotient(F.col("minute"), slot_length), n_samples)
    n_pairs = F.sum(n * (n - 1.0))
    cross_products = F.sum(F.col("total") ** 2 - F.col("squares"))
    agreement = F.zeroifnull(
        F.try_divide(cross_products * F.sum(n), n_pairs * F.sum("squares"))
    )
    best_agreement = F.max("agreement").over(Window.partitionBy("run_id"))
    return (
        join_lookup(steps, materialize_lookup(candidates), ["run_id"], "minute")
        .groupBy(*candidate_key, F.pmod("minute", slot_length), sample)
        .agg(
            F.count("*").alias("n"),
            F.sum("step").alias("total"),
            F.sum(F.col("step") ** 2).alias("squares"),
        )
        .groupBy(candidate_key)
        .agg(
            (agreement * F.sqrt(n_pairs)).alias("agreement_weight"),
            agreement.alias("agreement"),
        )
        .withColumns(
            {
                "agreement_weight": _normalize_by_run_max("agreement_weight"),
                "agreement": F.col("agreement") - best_agreement,
                "one_sample": (n_samples == 1).cast("double"),
                "popularity": F.sqrt(_normalize_by_run_max("n_runs")),
            }
        )
        .drop("n_runs")
    )


def _normalize_by_run_max(col_name: str) -> Column:
    clipped = F.greatest(col_name, F.lit(0.0))
    return F.zeroifnull(
        F.try_divide(clipped, F.max(clipped).over(Window.partitionBy("run_id")))
    )


def _locate_blanks(signal: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return the sample or cycle with the highest blank score for each run."""
    slot_length = F.col("minutes_per_sample")
    n_samples = F.col("samples_per_cycle")
    slot_index = floor_quotient(F.col("minute"), slot_length)
    labelled = join_lookup(signal, schedules, ["run_id"], "minute").withColumns(
        {
            "cycle": floor_quotient(slot_index, n_samples) + 1,
            "sample": F.pmod(slot_index, n_samples) + 1,
            "settled": F.pmod("minute", slot_length)
            >= F.least(F.lit(_SWITCH_MINUTES), slot_length - 1),
        }
    )
    candidates_expr = f"stack(2, '{MULTIPLEXED}', sample, '{SINGLE}', cycle) AS (blank_mode, blank_index)"
    # Add 1 to the denominator so an isolated outlier doesn't outscore a real blank.
    blank_score = F.sum("blankness") / (F.count("*") + 1)
    return (
        labelled.filter("settled")
        .selectExpr("run_id", "blankness", candidates_expr)
        .filter("blank_index > 0")
        .groupBy("run_id", "blank_mode", "blank_index")
        .agg(blank_score.alias("blankness"))
        .groupBy("run_id")
        .agg(F.max(F.struct("blankness", "blank_mode", "blank_index")).alias("best"))
        .select("run_id", "best.blank_mode", "best.blank_index")
    )
