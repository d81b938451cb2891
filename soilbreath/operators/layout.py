"""Detect each log's separator and header in a table of `run_id`, `line_no` and `line_text`.

Lines are pre-aggregated by block, and all log-level properties are derived from those few rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soilbreath.functions.times import is_time
from soilbreath.scale.salting import block_index, fits_broadcast, join_lookup

# A log's separator is the first candidate to reach MIN_SEPARATOR_COUNT occurrences.
SEPARATORS = {"comma": ",", "tab": "\t"}
MIN_SEPARATOR_COUNT = 51
BLOCK_KEY = ["run_id", "block"]
_SEPARATOR_SAMPLE_SIZE = 2 * MIN_SEPARATOR_COUNT - 1


def detect_separators(lines: DataFrame) -> DataFrame:
    """Detect the `separator` of each log that has commas or tabs; null if it has too few.

    One of the two must reach 51 within their first 101 occurrences, so only the first 101 matching
    lines are needed. Spark applies that limit before the shuffle, so long logs cost no more.
    """
    text = F.col("line_text")
    window = Window.partitionBy("run_id").orderBy("line_no")
    candidates = [
        F.when(F.regexp_count("marks", F.lit(sep)) >= MIN_SEPARATOR_COUNT, sep)
        for sep in SEPARATORS.values()
    ]
    return (
        lines.filter(text.contains(",") | text.contains("\t"))
        .select("run_id", "line_no", _line_separators())
        .withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= _SEPARATOR_SAMPLE_SIZE)
        .groupBy("run_id")
        .agg(_first_separators())
        .select("run_id", F.coalesce(*candidates).alias("separator"))
    )


def summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return each block's `n_lines`, `first_line`, first separators (`marks`) and data starts.

    Data starts at the first line whose first field is a timestamp. A timestamp contains neither
    separator, so the candidate line for each can be found in the same pass.
    """
    line_features = with_block(_with_leading_field(lines)).select(
        *BLOCK_KEY,
        "line_no",
        _line_separators(),
        is_time("leading").alias("timed"),
        F.substring("line_text", F.length("leading") + 1, 1).alias("ended_by"),
    )

    def first_data_line(sep: str) -> Column:
        return F.min(
            F.when(F.col("timed") & F.col("ended_by").isin(sep, ""), F.col("line_no"))
        )

    return line_features.groupBy(BLOCK_KEY).agg(
        F.count("*").alias("n_lines"),
        F.min("line_no").alias("first_line"),
        _first_separators(),
        *[first_data_line(sep).alias(name) for name, sep in SEPARATORS.items()],
    )


def find_data_starts(blocks: DataFrame) -> DataFrame:
    """Return each log's `n_lines`, `separator`, `first_data_line` and any `error`.

    `blocks` is the output of `summarize_blocks`. `is_long` flags logs that span multiple blocks.
    `timed_preamble` flags logs where a timestamp followed by the other separator precedes the data.
    """
    log_summaries = blocks.groupBy("run_id").agg(
        F.sum("n_lines").alias("n_lines"),
        (F.count("*") > 1).alias("is_long"),
        *[F.min(name).alias(name) for name in ("first_line", *SEPARATORS)],
    )
    separator_samples = blocks.selectExpr(
        "run_id", "block AS line_no", "marks AS line_text"
    )
    data_start = F.coalesce(
        *[
            F.when(F.col("separator") == sep, F.col(name))
            for name, sep in SEPARATORS.items()
        ]
    )
    error = F.when(F.col("separator").isNull(), "no_separator").when(
        data_start.isNull() | (data_start == F.col("first_line")), "no_header"
    )
    return log_summaries.join(
        detect_separators(separator_samples), "run_id", "left"
    ).select(
        "run_id",
        "n_lines",
        "is_long",
        "separator",
        data_start.alias("first_data_line"),
        (F.least(*SEPARATORS) < data_start).alias("timed_preamble"),
        error.alias("error"),
    )


def truncate_to_first_field(
    lines: DataFrame, data_starts: DataFrame | None = None
) -> DataFrame:
    """Truncate lines after the first comma or tab, keeping only what timestamp parsing needs.

    If `data_starts` is given, the few lines that could be a header are left intact.
    """
    prefix = F.left("line_text", F.length("leading") + 1)
    if data_starts is not None:

        def is_before_max_data_start(logs: DataFrame) -> Column:
            return F.col("line_no") < logs.agg(F.max("first_data_line")).scalar()

        is_header_candidate = is_before_max_data_start(data_starts) & (
            ~is_time("leading")
            | is_before_max_data_start(data_starts.filter("timed_preamble"))
        )
        prefix = F.when(is_header_candidate, F.col("line_text")).otherwise(prefix)
    return _with_leading_field(lines).select(
        "run_id", "line_no", prefix.alias("line_text")
    )


def preamble_aggregates() -> list[Column]:
    """Return the per-block aggregates for `find_headers`. Lines must have `first_data_line`."""
    preamble_line_no = F.when(
        F.col("line_no") < F.col("first_data_line"), F.col("line_no")
    )
    return [
        F.first("separator").alias("separator"),
        F.count(preamble_line_no).alias("n_early"),
        F.max_by("line_text", preamble_line_no).alias("last_early_text"),
    ]


def find_headers(blocks: DataFrame) -> DataFrame:
    """Return each log's `separator`, `header_row` and `header_text` from `preamble_aggregates`.

    The header is the line just before the data; `header_row` is its zero-based index.
    """
    return (
        blocks.filter("n_early > 0")
        .groupBy("run_id")
        .agg(
            F.first("separator").alias("separator"),
            (F.sum("n_early") - 1).alias("header_row"),
            F.max_by("last_early_text", "block").alias("header_text"),
        )
    )


def with_block(lines: DataFrame) -> DataFrame:
    """Add each line's `block` index."""
    return lines.withColumn("block", block_index("line_no"))


def join_logs(
    lines: DataFrame, logs: DataFrame, blocks: DataFrame, by_block: bool = False
) -> DataFrame:
    """Join lines to their matching rows in `logs` and `blocks`.

    Tables too large to broadcast are joined by block, which avoids skew from long logs. With
    `by_block` the result is always partitioned by block, so block windows need no second shuffle.
    """
    lines = with_block(lines)
    if not (fits_broadcast(logs) and fits_broadcast(blocks)):
        return lines.join(blocks.join(logs, "run_id"), BLOCK_KEY)
    if by_block:
        lines = lines.repartition(*BLOCK_KEY)
    return lines.join(F.broadcast(logs), "run_id").join(F.broadcast(blocks), BLOCK_KEY)


def is_data_line() -> Column:
    """Return whether a line is non-empty and at or after its `first_data_line`."""
    return (F.col("line_text") != "") & (F.col("line_no") >= F.col("first_data_line"))


def data_lines(lines: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the non-empty lines after the header, joined to their row in `logs`.

    `logs` has one row per log to include, with at least `run_id` and `first_data_line`.
    """
    projected = lines.select("run_id", "line_no", "line_text")
    return join_lookup(projected, logs, ["run_id"], "line_no").filter(is_data_line())


def _with_leading_field(lines: DataFrame) -> DataFrame:
    leading_field = F.substring_index(F.substring_index("line_text", ",", 1), "\t", 1)
    return lines.withColumn("leading", leading_field)


def _line_separators() -> Column:
    separators = F.regexp_replace("line_text", "[^,\t]++", "")
    return F.substring(separators, 1, _SEPARATOR_SAMPLE_SIZE).alias("marks")


def _first_separators() -> Column:
    ordered_separators = F.sort_array(F.collect_list(F.struct("line_no", "marks")))[
        "marks"
    ]
    return F.substring(
        F.concat_ws("", ordered_separators), 1, _SEPARATOR_SAMPLE_SIZE
    ).alias("marks")
