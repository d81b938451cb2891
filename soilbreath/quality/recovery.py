"""Recover readings from logs that fail strict validation.

Parsing here is lenient: separators are detected per line, many timestamp formats are accepted, time
gaps are ignored, headers may repeat or change, column names are case-insensitive, and a missing
header can be inferred. Output rows record their provenance so they can be handled separately.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soilbreath.functions.text import first_field, normalize_column_name, strip
from soilbreath.functions.times import micros_between
from soilbreath.operators import cells
from soilbreath.plans.logs import LogPlan
from soilbreath.scale.ordering import with_preceding_aggregates
from soilbreath.scale.salting import join_catalogue, join_lookup
from soilbreath.scale.scratch import materialize, materialize_lookup

_MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
_FIRST_SEPARATOR_PATTERN = r'^(?:"[^"]*+")?[^,;|\t]*+([,;|\t])'
_LENIENT_TIMESTAMP_PATTERN = (
    r"^(\d{1,4}|[a-z]{3,9})[-/. ]+(\d{1,2}|[a-z]{3,9})[-/., ]+(\d{1,4})[ t_]+"
    r"(\d{1,2}):(\d\d)(?::(\d\d(?:\.\d{1,6})?))? ?([ap]m)?z?\z"
)


def recover_rejected_logs(
    log_plan: LogPlan, runs: DataFrame, gas_headers: DataFrame
) -> DataFrame:
    """Return one concentration (mol/L) per recovered line and gas, with the log's rejection `error`.

    `header_source` is 'own', or 'borrowed' if inferred from the same analyser's valid logs. A header
    is inferred only if all such logs with the same column count agree on the gas columns.
    """
    lines = materialize(
        _parse_lines_leniently(log_plan.rejected_lines(log_plan.profiles))
    )
    data_rows = lines.filter("is_data")
    headers = materialize_lookup(
        _find_candidate_headers(lines.filter("NOT is_data"), gas_headers)
    )

    header_markers = headers.selectExpr(
        "run_id", "header_line AS line_no", "header_line"
    )
    with_header_line = with_preceding_aggregates(
        data_rows.unionByName(header_markers, allowMissingColumns=True),
        ["run_id"],
        "line_no",
        header_line=(F.max, F.col("header_line")),
    ).filter("is_data")
    with_date_order = materialize(
        join_lookup(
            with_header_line,
            materialize_lookup(_infer_date_orders(data_rows)),
            ["run_id"],
            "line_no",
        )
    )
    with_own_header = join_lookup(
        with_date_order, headers, ["run_id", "header_line"], "line_no"
    )

    headerless_rows = with_date_order.filter("header_line IS NULL").withColumn(
        "width", F.size(cells.line_fields())
    )
    inferred_channels = materialize_lookup(
        _infer_channels_from_analyser(headerless_rows, log_plan, runs)
    )
    with_inferred_header = join_lookup(
        headerless_rows, inferred_channels, ["run_id", "width"], "line_no"
    )
    return _extract_concentrations(with_own_header, "own").unionByName(
        _extract_concentrations(with_inferred_header, "borrowed")
    )


def _parse_lines_leniently(lines: DataFrame) -> DataFrame:
    """Add the `separator` and the `day_first` and `month_first` timestamps to each delimited line."""
    timestamp_text = F.lower(strip(first_field(F.col("line_text"), F.col("separator"))))
    parts = F.split(
        F.regexp_replace(
            timestamp_text, _LENIENT_TIMESTAMP_PATTERN, "$1;$2;$3;$4;$5;0$6;$7"
        ),
        ";",
    )
    first, second, third = (F.col("parts")[i] for i in range(3))
    year_first = F.when(F.length(first) == 4, _lenient_timestamp(first, second, third))
    return (
        lines.withColumn(
            "separator", F.regexp_extract("line_text", _FIRST_SEPARATOR_PATTERN, 1)
        )
        .filter("separator <> ''")
        .withColumn(
            "parts", F.when(timestamp_text.rlike(_LENIENT_TIMESTAMP_PATTERN), parts)
        )
        .withColumn(
            "day_first",
            F.coalesce(year_first, _lenient_timestamp(third, second, first)),
        )
        .withColumn(
            "month_first",
            F.coalesce(year_first, _lenient_timestamp(third, first, second)),
        )
        .withColumn("is_data", F.coalesce("day_first", "month_first").isNotNull())
        .drop("parts")
    )


def _lenient_timestamp(year: Column, month: Column, day: Column) -> Column:
    hour, minute, second, am_pm = (F.col("parts")[i] for i in range(3, 7))
    hours = hour.cast("int")
    month_from_name = F.array_position(F.lit(_MONTHS), F.left(month, F.lit(3))).cast(
        "int"
    )
    month_no = F.when(F.length(month) > 2, month_from_name).otherwise(
        month.try_cast("int")
    )
    return F.try_make_timestamp_ntz(
        F.when(F.length(year) == 2, 2000).when(F.length(year) == 4, 0)
        + year.try_cast("int"),
        F.when(month_no.between(1, 12), month_no),
        day.try_cast("int"),
        F.when(am_pm == "", hours).otherwise(
            hours % 12 + 12 * (am_pm == "pm").cast("int")
        ),
        minute.cast("int"),
        second.cast("decimal(9, 6)"),
    )


def _infer_date_orders(data_rows: DataFrame) -> DataFrame:
    """Flag logs where month-first parses more lines than day-first, breaking ties by shorter time span."""

    def parse_cost(timestamp_col: str) -> Column:
        return F.array(
            -F.count(timestamp_col),
            micros_between(F.min(timestamp_col), F.max(timestamp_col)),
        )

    return data_rows.groupBy("run_id").agg(
        (parse_cost("month_first") < parse_cost("day_first")).alias("is_month_first")
    )


def _find_candidate_headers(lines: DataFrame, gas_headers: DataFrame) -> DataFrame:
    """Find lines that name a gas in a known unit, with each gas's first column in `channels`."""
    header_text = F.col("header_text")
    catalogue = gas_headers.select(
        normalize_column_name(header_text).alias("name"),
        "gas",
        cells.unit_scale(cells.unit_of(header_text)).alias("scale"),
    ).filter("scale IS NOT NULL")
    column_names = (
        lines.select(
            "run_id", "line_no", F.posexplode(cells.line_fields()).alias("at", "name")
        )
        .filter("at > 0")
        .withColumn("name", normalize_column_name(strip(F.col("name"))))
    )
    return (
        join_catalogue(column_names, catalogue, "name")
        .groupBy("run_id", "line_no", "gas")
        .agg(
            F.min(F.struct(F.col("at").alias("column_no"), "gas", "scale")).alias(
                "channel"
            )
        )
        .groupBy("run_id", F.col("line_no").alias("header_line"))
        .agg(F.collect_list("channel").alias("channels"))
    )


def _infer_channels_from_analyser(
    headerless_rows: DataFrame, log_plan: LogPlan, runs: DataFrame
) -> DataFrame:
    analysers = runs.select("run_id", "analyser_id")
    header_widths = log_plan.headers.select(
        "run_id", F.size(cells.header_fields()).alias("width")
    )
    consistent_layouts = (
        log_plan.profiles.filter("error IS NULL")
        .join(header_widths, "run_id")
        .join(analysers, "run_id")
        .groupBy("analyser_id", "width")
        .agg(F.min("channels").alias("channels"), F.max("channels").alias("rival"))
        .filter("channels = rival")
    )
    # Lines with fewer fields than the log's maximum are truncated and must not match another layout.
    max_widths = (
        headerless_rows.groupBy("run_id")
        .agg(F.max("width").alias("width"))
        .join(analysers, "run_id")
    )
    return join_lookup(
        max_widths, consistent_layouts, ["analyser_id", "width"], "run_id"
    ).select("run_id", "width", "channels")


def _extract_concentrations(data_rows: DataFrame, header_source: str) -> DataFrame:
    timestamp = F.when(F.col("is_month_first"), F.col("month_first")).otherwise(
        F.col("day_first")
    )
    with_decimal_point = F.when(
        F.col("separator") != ",", F.translate("cell", ",", ".")
    )
    number_text = F.coalesce(with_decimal_point, "cell")
    return cells.gas_cells(data_rows.filter(timestamp.isNotNull())).select(
        "run_id",
        "line_no",
        timestamp.alias("datetime"),
        "gas",
        cells.cell_concentration(number_text, F.col("scale")).alias("concentration"),
        "error",
        F.lit(header_source).alias("header_source"),
    )
