"""Validate timestamps and infer each log's time format from the gaps between readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soilbreath.functions.text import first_field, null_if_empty
from soilbreath.functions.times import (
    FORMAT_NUMBERS,
    TIME_FORMATS,
    micros_between,
    parse_time,
)
from soilbreath.operators.layout import BLOCK_KEY, is_data_line, with_block
from soilbreath.scale.ordering import with_previous

# Timestamps are plausible if the largest and smallest gaps differ by less than an hour.
MAX_GAP_SPREAD_MICROS = 3_600_000_000


def with_time_text(lines: DataFrame) -> DataFrame:
    """Add `time_text`, the first field of each data line; null if it is empty."""
    field = first_field(F.col("line_text"), F.col("separator"))
    return lines.withColumn("time_text", null_if_empty(field))


def with_datetime(lines: DataFrame) -> DataFrame:
    """Add `datetime` to data lines, parsed according to their `format_no` column."""
    parsed = parse_time("time_text", F.col("format_no"))
    return with_time_text(lines).withColumn("datetime", parsed).drop("time_text")


def evaluate_time_formats(lines: DataFrame) -> DataFrame:
    """Evaluate all formats on lines with `first_data_line`; see `combine_format_trials`."""
    return combine_format_trials(evaluate_formats_by_block(with_block(lines)))


def evaluate_formats_by_block(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Evaluate all formats on each block's data lines in one pass, along with any `extra_aggs`."""
    is_data = F.col("is_data")
    window = Window.partitionBy(BLOCK_KEY).orderBy(is_data, "line_no")
    parsed = (
        with_time_text(lines.withColumn("is_data", is_data_line()))
        .withColumn("time_text", F.when(is_data, F.col("time_text")))
        .withColumns({f"time_{f.number}": f.parse("time_text") for f in TIME_FORMATS})
        .withColumns(
            {f"previous_{n}": F.lag(f"time_{n}").over(window) for n in FORMAT_NUMBERS}
        )
    )
    data_line_no = F.when(is_data, F.col("line_no"))

    def evaluate_format(format_no: int) -> Column:
        time = F.col(f"time_{format_no}")
        gap = micros_between(F.col(f"previous_{format_no}"), time)
        all_parsed = F.count(time) == F.count("time_text")
        return _trial_struct(
            format_no, all_parsed, F.min(gap), F.max(gap), F.min_by(time, data_line_no)
        )

    return parsed.groupBy(BLOCK_KEY).agg(
        F.count(data_line_no).alias("n_rows"),
        F.bool_or(F.col("time_1") != F.col("time_2")).alias("orders_differ"),
        F.max(data_line_no).alias("last_data_line"),
        *map(evaluate_format, FORMAT_NUMBERS),
        *[
            F.max_by(f"time_{n}", data_line_no).alias(f"end_{n}")
            for n in FORMAT_NUMBERS
        ],
        *extra_aggs,
    )


def combine_format_trials(blocks: DataFrame) -> DataFrame:
    """Merge per-block format trials for each log, including the gaps across block boundaries.

    Returns one row per log with a `trial_n` struct for each format number n: `fits` (whether every
    timestamp parses), `min_gap`, `max_gap` and `start`. Also returns `n_rows`, `last_data_line`
    and `orders_differ` (whether day-first and month-first parsing disagree on any line).
    """
    window = Window.partitionBy("run_id").orderBy("block")

    def merge_trials(format_no: int) -> Column:
        trial = F.col(f"trial_{format_no}")
        boundary_gap = micros_between(F.col(f"previous_{format_no}"), trial["start"])
        gaps = F.min(F.least(trial["min_gap"], boundary_gap)), F.max(
            F.greatest(trial["max_gap"], boundary_gap)
        )
        return _trial_struct(
            format_no,
            F.bool_and(trial["fits"]),
            *gaps,
            F.min_by(trial["start"], "block"),
        )

    return (
        blocks.filter("n_rows > 0")
        .withColumns(
            {f"previous_{n}": F.lag(f"end_{n}").over(window) for n in FORMAT_NUMBERS}
        )
        .groupBy("run_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.bool_or("orders_differ").alias("orders_differ"),
            F.max("last_data_line").alias("last_data_line"),
            *map(merge_trials, FORMAT_NUMBERS),
        )
    )


def extend_format_trials(existing: DataFrame, appended: DataFrame) -> DataFrame:
    """Update trials incrementally. `appended` must cover each log from `last_data_line` onward."""

    def merge_trials(format_no: int) -> Column:
        trial = F.col(f"trial_{format_no}")
        gaps = F.min(trial["min_gap"]), F.max(trial["max_gap"])
        start = F.min_by(trial["start"], "is_later")
        return _trial_struct(format_no, F.bool_and(trial["fits"]), *gaps, start)

    trials = existing.withColumn("is_later", F.lit(False)).unionByName(
        appended.withColumn("is_later", F.lit(True)), allowMissingColumns=True
    )
    return trials.groupBy("run_id").agg(
        F.max("last_data_line").alias("last_data_line"),
        *map(merge_trials, FORMAT_NUMBERS),
    )


def is_valid_format(format_no: int) -> Column:
    """Return whether a format's trial parsed every timestamp in the log with plausible gaps.

    Swapping day and month causes a one-month jump at midnight, which fails the gap check.
    """
    trial = F.col(f"trial_{format_no}")
    return trial["fits"] & (trial["max_gap"] - trial["min_gap"] < MAX_GAP_SPREAD_MICROS)


def choose_time_formats(trials: DataFrame, preference: Sequence[int]) -> DataFrame:
    """Add each log's first valid `format_no` in `preference`, and its first timestamp, `origin`."""
    validity = {format_no: is_valid_format(format_no) for format_no in preference}
    formats = [F.when(is_valid, format_no) for format_no, is_valid in validity.items()]
    starts = [
        F.when(is_valid, F.col(f"trial_{n}.start")) for n, is_valid in validity.items()
    ]
    return trials.withColumns(
        {"format_no": F.coalesce(*formats), "origin": F.coalesce(*starts)}
    )


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Compute `gap_micros` between consecutive distinct readings; null if either timestamp is."""
    times = readings.select("run_id", "seq", "datetime")
    gap = micros_between(F.col("previous_datetime"), F.col("datetime"))
    return with_previous(times, ["run_id"], "seq", ["datetime"]).select(
        *times.columns, gap.alias("gap_micros")
    )


def gap_spread(gaps: DataFrame) -> DataFrame:
    """Return each run's gap range in seconds and whether its timestamps are `plausible`."""
    gap = F.col("gap_micros")
    spread = F.max(gap) - F.min(gap)
    return gaps.groupBy("run_id").agg(
        F.count("*").alias("n_readings"),
        F.count(gap).alias("n_gaps"),
        (F.min(gap) / 1e6).alias("min_gap_s"),
        (F.max(gap) / 1e6).alias("max_gap_s"),
        (spread / 1e6).alias("spread_s"),
        F.coalesce(spread < MAX_GAP_SPREAD_MICROS, F.lit(False)).alias("plausible"),
    )


def _trial_struct(
    format_no: int, all_parsed: Column, min_gap: Column, max_gap: Column, start: Column
) -> Column:
    return F.struct(
        all_parsed.alias("fits"),
        min_gap.alias("min_gap"),
        max_gap.alias("max_gap"),
        start.alias("start"),
    ).alias(f"trial_{format_no}")
