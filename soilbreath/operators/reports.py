"""Format metrics as reports and parse existing reports.

A report has one line per distinct timestamp: `cycle`, `sample`, `datetime`, then the
`<gas>_<metric>` columns, ordered by metric and then by gas.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soilbreath.functions.text import null_if_empty, parse_integer, parse_number
from soilbreath.functions.times import format_iso_timestamp
from soilbreath.operators.statistics import METRICS, SLOT_STATS_COLUMNS
from soilbreath.scale.ordering import with_row_number
from soilbreath.scale.salting import join_lookup
from soilbreath.scale.scratch import materialize

REPORT_KEY = ["run_id", "sample"]
LEADING_COLUMNS = ["cycle", "sample", "datetime"]
REPORTED_COLUMNS = ["run_id", *LEADING_COLUMNS, "gas", *METRICS]
_GAS_SUFFIX = "_flux"


def deduplicate_by_timestamp(
    readings: DataFrame, partition_keys: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Keep the first reading by `seq` for each run and timestamp. Reports include only these.

    Spark drops duplicates before the shuffle, so a stuck clock causes no skew. There is no shuffle
    if the input is partitioned by `partition_keys`: the run and any timestamp-derived columns.
    """
    window = Window.partitionBy(*partition_keys, "datetime").orderBy("seq")
    return (
        readings.withColumn("place", F.row_number().over(window))
        .filter("place = 1")
        .drop("place")
    )


def with_report_row_number(readings: DataFrame) -> DataFrame:
    """Add `row_no` within each run, ordered by cycle, sample, timestamp and then `seq`.

    A range-partitioned sort distributes even a huge slot across tasks and yields ids in sort order.
    """
    ordered = materialize(readings).orderBy("run_id", *LEADING_COLUMNS, "seq")
    indexed = materialize(ordered.withColumn("place", F.monotonically_increasing_id()))
    return with_row_number(indexed, ["run_id"], "place").drop("place")


def unpivot_metrics(metrics: DataFrame) -> DataFrame:
    """Unpivot to six rows per reading and gas: `metric`, report `column_name`, `metric_value`."""
    keys = ["run_id", "seq", "datetime", "cycle", "sample", "gas"]
    return metrics.unpivot(keys, METRICS, "metric", "metric_value").select(
        *keys,
        "metric",
        F.concat_ws("_", "gas", "metric").alias("column_name"),
        "metric_value",
    )


def wide_report(report_rows: DataFrame, fluxes: Mapping[str, Column]) -> DataFrame:
    """Build one wide report table for all runs. `fluxes` maps each gas to its flux expression."""

    def gas_metric_column(gas: str, metric: str) -> Column:
        slot_stats = F.try_element_at("figures", F.lit(gas))
        return _metric_column(metric, fluxes[gas], slot_stats).alias(f"{gas}_{metric}")

    columns = [gas_metric_column(gas, metric) for metric in METRICS for gas in fluxes]
    return report_rows.select("run_id", *LEADING_COLUMNS, *columns)


def report_name(file_name: Column, sample: Column) -> Column:
    """Return `<log file stem>_<sample>_out.csv`, or null if the log has no file name."""
    stem = F.regexp_replace(file_name, r"\.[^.]*+\z", "")
    return F.concat(stem, F.lit("_"), sample.cast("string"), F.lit("_out.csv"))


def report_headers(report_rows: DataFrame) -> DataFrame:
    """Return each report's `start` and a `header_text` built from the gases in `fluxes`."""

    def column_names(metric: str) -> Column:
        return F.transform("gases", lambda gas: F.concat(gas, F.lit(f"_{metric}")))

    header = F.concat_ws(",", F.lit(LEADING_COLUMNS), *map(column_names, METRICS))
    return (
        report_rows.groupBy(*REPORT_KEY, F.col("fluxes.gas").alias("gases"))
        .agg(F.min("datetime").alias("start"))
        .select(*REPORT_KEY, "start", header.alias("header_text"))
    )


def report_line() -> Column:
    """Format a report row as a CSV line, at full precision and with nulls as empty fields."""

    def format_cells(metric: str) -> Column:
        def format_cell(entry: Column) -> Column:
            value = _metric_column(
                metric, entry["flux"], F.col("figures")[entry["gas"]]
            )
            return F.coalesce(value.cast("string"), F.lit(""))

        return F.transform("fluxes", format_cell)

    return F.concat_ws(
        ",",
        "cycle",
        "sample",
        format_iso_timestamp(F.col("datetime")),
        *map(format_cells, METRICS),
    )


def _metric_column(metric: str, flux: Column, slot_stats: Column) -> Column:
    if metric in SLOT_STATS_COLUMNS:
        return slot_stats[metric]
    return flux if metric == "flux" else flux - slot_stats["flux_blank_avg"]


def report_layouts(lines: DataFrame) -> DataFrame:
    """Resolve each report's column indices by header name, since gas order varies."""

    def column_index(name: Column) -> Column:
        return (F.array_position("names", name) - 1).cast("int")

    def gas_column_indices(flux_name: Column) -> Column:
        gas = F.left(flux_name, F.length(flux_name) - len(_GAS_SUFFIX))
        indices = [
            column_index(F.concat(gas, F.lit(f"_{m}"))).alias(f"{m}_at")
            for m in METRICS
        ]
        return F.struct(gas.alias("gas"), *indices)

    flux_names = F.array_distinct(
        F.filter("names", lambda name: name.endswith(_GAS_SUFFIX))
    )
    return (
        lines.groupBy("report_id")
        .agg(
            F.min("line_no").alias("header_line"),
            F.split(F.min_by("line_text", "line_no"), ",").alias("names"),
        )
        .select(
            "report_id",
            "header_line",
            *[
                column_index(F.lit(name)).alias(f"{name}_at")
                for name in LEADING_COLUMNS
            ],
            F.transform(flux_names, gas_column_indices).alias("gases"),
        )
    )


def parse_reports(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse reports into one row per line and gas, with six metrics. `datetime` stays a string."""

    def get_field(name: str) -> Column:
        return F.get("fields", f"{name}_at")

    non_empty = lines.select("report_id", "line_no", "line_text").filter(
        "line_text <> ''"
    )
    rows = join_lookup(non_empty, layouts, ["report_id"], "line_no").filter(
        "line_no > header_line"
    )
    return (
        with_row_number(rows, ["report_id"], "line_no")
        .withColumn("fields", F.split("line_text", ","))
        .withColumns(
            {
                "cycle": parse_integer(get_field("cycle")),
                "sample": parse_integer(get_field("sample")),
                "datetime": null_if_empty(get_field("datetime")),
            }
        )
        .select("*", F.inline("gases"))
        .select(
            "report_id",
            "row_no",
            "gas",
            *LEADING_COLUMNS,
            *[parse_number(get_field(metric)).alias(metric) for metric in METRICS],
        )
    )
