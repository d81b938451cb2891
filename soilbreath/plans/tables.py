"""Standardize tabular instrument data that uses the vendor's column names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from soilbreath.functions.times import FORMAT_NUMBERS
from soilbreath.gases import default_gas_headers
from soilbreath.operators import cells, clock
from soilbreath.scale.salting import join_lookup
from soilbreath.scale.scratch import materialize_lookup

_MAX_RUNS_IN_ERROR = 10
# Delimit column names with a control character, since they may contain commas and tabs.
_UNIT_SEPARATOR = "\x1f"


class UnreadableTableError(ValueError):
    """Raised when a table's gas columns or timestamps can't be parsed."""


def standardize_table(
    table: DataFrame,
    gas_headers: DataFrame | None = None,
    time_formats: Sequence[int] = FORMAT_NUMBERS,
) -> DataFrame:
    """Return one row per input row and gas: `run_id`, `seq`, `datetime`, `gas` and `concentration`.

    Besides `run_id` and `seq` (the order within a run), `table` must have a timestamp string column
    followed by the vendor's string or numeric columns. These are parsed like log columns, and unknown
    ones are dropped. Raises `UnreadableTableError` for any error that would get a log rejected.
    """
    vendor_columns = table.drop("run_id", "seq").columns
    channels = _find_channels(table, vendor_columns, gas_headers)
    safe_names = [
        f"c{vendor_columns.index(name)}" if name in vendor_columns else name
        for name in table.columns
    ]
    time_text = F.coalesce(F.col("c0").cast("string"), F.lit(""))
    rows = table.toDF(*safe_names).withColumns(
        {
            "line_no": F.col("seq"),
            "first_data_line": F.col("seq"),
            "line_text": F.concat(time_text, F.lit(_UNIT_SEPARATOR)),
            "separator": F.lit(_UNIT_SEPARATOR),
        }
    )
    detected_formats = clock.choose_time_formats(
        clock.evaluate_time_formats(rows), time_formats
    )
    formats = materialize_lookup(detected_formats.select("run_id", "format_no"))
    if (
        invalid_runs := formats.filter("format_no IS NULL")
        .orderBy("run_id")
        .take(_MAX_RUNS_IN_ERROR)
    ):
        raise UnreadableTableError(
            f"bad_time in runs {[run.run_id for run in invalid_runs]}"
        )

    def build_reading_struct(index: int, gas: str, scale: float) -> Column:
        concentration = cells.cell_concentration(
            F.col(f"c{index}").cast("string"), F.lit(scale)
        )
        return F.struct(F.lit(gas).alias("gas"), concentration.alias("concentration"))

    readings = F.array(*(build_reading_struct(*channel) for channel in channels))
    timestamped = clock.with_datetime(join_lookup(rows, formats, ["run_id"], "seq"))
    return timestamped.select("run_id", "seq", "datetime", F.inline(readings))


def _find_channels(
    table: DataFrame, column_names: list[str], gas_headers: DataFrame | None
) -> list[Row]:
    header = table.sparkSession.range(1, numPartitions=1).select(
        F.col("id").alias("run_id"),
        F.lit(_UNIT_SEPARATOR).alias("separator"),
        F.lit(_UNIT_SEPARATOR.join(column_names)).alias("header_text"),
    )
    catalogue = gas_headers or default_gas_headers(table.sparkSession)
    result = cells.channels_per_log(cells.gas_channels(header, catalogue)).first()
    errors = (
        [e for e in ("unknown_unit", "duplicate_gas") if result[e]]
        if result
        else ["no_gas"]
    )
    if errors:
        raise UnreadableTableError(f"{errors[0]} in columns {column_names}")
    return result.channels
