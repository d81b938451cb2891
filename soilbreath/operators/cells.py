"""Parse headers and data lines into columns, gas channels and concentrations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soilbreath.functions.numbers import moles_per_litre, evaluate_once
from soilbreath.functions.text import null_if_empty, parse_number, split_fields, strip
from soilbreath.gases import UNIT_MARKERS, UNIT_SCALES
from soilbreath.operators.flux import attach_molar_mass, compute_flux
from soilbreath.scale.salting import join_catalogue


def header_fields() -> Column:
    """Split `header_text` into untrimmed column names."""
    return split_fields(F.col("header_text"), F.col("separator"))


def line_fields() -> Column:
    """Split `line_text` into untrimmed fields."""
    return split_fields(F.col("line_text"), F.col("separator"))


def text_cells(lines: DataFrame) -> DataFrame:
    """Explode data lines by their `names` array into `column_no`, `header_text` and `cell`."""
    return (
        lines.withColumn("fields", line_fields())
        .select(
            "run_id",
            "row_no",
            "fields",
            F.posexplode("names").alias("column_no", "name"),
        )
        .select(
            "run_id",
            "row_no",
            "column_no",
            null_if_empty(F.col("name")).alias("header_text"),
            null_if_empty(F.get("fields", "column_no")).alias("cell"),
        )
    )


def value_columns(headers: DataFrame) -> DataFrame:
    """Return `column_no` and the trimmed name, `header_text`, of each column after the timestamp."""
    return (
        headers.select(
            "run_id", F.posexplode(header_fields()).alias("column_no", "name")
        )
        .filter("column_no > 0")
        .select("run_id", "column_no", strip(F.col("name")).alias("header_text"))
    )


def unit_of(name: Column) -> Column:
    """Infer the unit from a column name: 'ppm', 'ppb' or null."""
    return F.coalesce(
        *[F.when(name.contains(marker), unit) for marker, unit in UNIT_MARKERS.items()]
    )


def unit_scale(unit: Column) -> Column:
    """Return the factor that converts a value in `unit` to a mole fraction."""
    return F.coalesce(
        *[F.when(unit == name, scale) for name, scale in UNIT_SCALES.items()]
    )


def gas_channels(headers: DataFrame, gas_headers: DataFrame) -> DataFrame:
    """Return the columns found in the catalogue, with `gas`, `unit` and a `duplicate_gas` flag."""
    catalogue = gas_headers.select("header_text", "gas")
    gas_window = Window.partitionBy("run_id", "gas")
    return join_catalogue(value_columns(headers), catalogue, "header_text").select(
        "run_id",
        "column_no",
        "header_text",
        "gas",
        unit_of(F.col("header_text")).alias("unit"),
        (F.count("*").over(gas_window) > 1).alias("duplicate_gas"),
    )


def channels_per_log(channels: DataFrame) -> DataFrame:
    """Collect `channels` in column order, with validation flags, for each log with gas columns."""
    channel = F.struct("column_no", "gas", unit_scale(F.col("unit")).alias("scale"))
    return channels.groupBy("run_id").agg(
        F.sort_array(F.collect_list(channel)).alias("channels"),
        F.bool_or(F.col("unit").isNull()).alias("unknown_unit"),
        F.bool_or("duplicate_gas").alias("duplicate_gas"),
    )


def gas_cells(lines: DataFrame) -> DataFrame:
    """Explode data lines into one row per entry of `channels`, with the raw text as `cell`."""
    return (
        lines.withColumn("fields", line_fields())
        .select("*", F.inline("channels"))
        .withColumn("cell", F.get("fields", "column_no"))
        .drop("fields", "channels", "line_text")
    )


def cell_concentration(cell: Column, scale: Column) -> Column:
    """Parse a gas cell and convert it to mol/L; null if it is not numeric."""
    return moles_per_litre(parse_number(cell), scale)


def attach_channel_masses(logs: DataFrame, gas_masses: DataFrame) -> DataFrame:
    """Add `molar_mass` to `channels`, dropping unmatched channels and logs with no matches."""
    log_columns = logs.drop("channels").columns
    channel = F.struct("column_no", "gas", "scale", "molar_mass")
    return (
        attach_molar_mass(logs.select(*log_columns, F.inline("channels")), gas_masses)
        .groupBy(log_columns)
        .agg(F.sort_array(F.collect_list(channel)).alias("channels"))
    )


def flux_array() -> Column:
    """Build a line's array of `gas` and `flux` in column order. `channels` needs `molar_mass`."""

    def parse_flux(fields: Column, channel: Column) -> Column:
        concentration = cell_concentration(
            F.get(fields, channel["column_no"]), channel["scale"]
        )
        flux = compute_flux(concentration, channel["molar_mass"])
        return F.struct(channel["gas"].alias("gas"), flux.alias("flux"))

    return evaluate_once(
        line_fields(),
        lambda fields: F.transform("channels", lambda c: parse_flux(fields, c)),
    )


def unpack_fluxes(readings: DataFrame) -> DataFrame:
    """Explode the `fluxes` array into one row per reading and gas."""
    return readings.select("*", F.inline("fluxes")).drop("fluxes")
