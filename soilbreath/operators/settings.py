"""Validate run settings and load them from saved config files."""

import functools
import operator
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soilbreath import config
from soilbreath.config import (
    SETTING_COLUMNS,
    SETTINGS,
    SETTINGS_SCHEMA,
    SQL_TYPES,
    ConfigError,
    Settings,
    parse_config,
)
from soilbreath.functions.numbers import is_finite
from soilbreath.functions.text import null_if_empty
from soilbreath.operators.blank import BLANK_MODES
from soilbreath.scale.shipping import register_pickle_by_value

register_pickle_by_value(config.__name__)
register_pickle_by_value(__name__)

_ARROW_TYPES = {int: pa.int64(), float: pa.float64(), str: pa.string()}


def _validation_rules() -> dict[str, Column]:
    area = F.col("soil_surface_area")
    return {
        "blank_index": F.col("blank_index").isNotNull(),
        "blank_mode": F.col("blank_mode").isin(*BLANK_MODES),
        "discard_minutes": F.col("discard_minutes").isNotNull(),
        "flow_rate": is_finite(F.col("flow_rate")),
        "minutes_per_sample": F.col("minutes_per_sample") >= 1,
        "samples_per_cycle": F.col("samples_per_cycle") >= 1,
        "soil_surface_area": is_finite(area) & (area > 0),
        "total_cycles": F.col("total_cycles") >= 1,
    }


def validate_settings(runs: DataFrame) -> DataFrame:
    """Add `bad_settings` (invalid setting names in alphabetical order) and a `valid` flag."""
    invalid_names = [
        F.when(rule, None).otherwise(name) for name, rule in _validation_rules().items()
    ]
    return runs.withColumn(
        "bad_settings", null_if_empty(F.concat_ws(",", *invalid_names))
    ).withColumn("valid", F.col("bad_settings").isNull())


def valid_settings(runs: DataFrame) -> DataFrame:
    """Return `run_id` and the eight settings for runs that pass validation."""
    is_valid = functools.reduce(operator.and_, _validation_rules().values())
    return runs.filter(is_valid).select("run_id", *SETTING_COLUMNS)


def with_shared_settings(runs: DataFrame, settings: Settings) -> DataFrame:
    """Add the eight settings to every row as literal columns."""
    return runs.withColumns(
        {s.column: F.lit(settings[s.column]).cast(SQL_TYPES[s.kind]) for s in SETTINGS}
    )


def load_configs(config_files: DataFrame) -> DataFrame:
    """Parse each saved config file into one row with its eight settings or an `error`.

    Spark has no TOML reader, so the standard library parser runs on the executors.
    """
    return (
        config_files.dropDuplicates(["config_id"])
        .select("config_id", "run_id", "saved_at", "config_text")
        .mapInArrow(
            _parse_batches,
            f"config_id BIGINT, run_id BIGINT, saved_at TIMESTAMP_NTZ, {SETTINGS_SCHEMA}, "
            "error STRING",
        )
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = [(setting.column, _ARROW_TYPES[setting.kind]) for setting in SETTINGS]
    schema = pa.schema([*fields, ("error", pa.string())])
    for batch in batches:
        results = [_try_parse_config(text) for text in batch["config_text"].to_pylist()]
        parsed = pa.RecordBatch.from_pylist(results, schema)
        passthrough = batch.drop_columns("config_text")
        yield pa.record_batch(
            passthrough.columns + parsed.columns,
            names=passthrough.column_names + parsed.column_names,
        )


def _try_parse_config(text: str | None) -> Settings:
    try:
        return parse_config(text)
    except ConfigError as error:
        return {"error": error.reason}
