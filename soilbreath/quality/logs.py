"""Data quality checks for values that are silently dropped or misparsed when logs are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilbreath.functions.numbers import finite_or_null, is_finite
from soilbreath.functions.text import (
    normalize_column_name,
    null_if_empty,
    parse_number,
    strip,
)
from soilbreath.operators.cells import value_columns
from soilbreath.operators.clock import is_valid_format


def ambiguous_date_logs(format_trials: DataFrame) -> DataFrame:
    """Find logs that parse as both day-first and month-first, and so may get the wrong date."""
    return format_trials.filter(
        is_valid_format(1) & is_valid_format(2) & F.col("orders_differ")
    ).select(
        "run_id",
        "n_rows",
        F.col("trial_1.start").alias("day_first_start"),
        F.col("trial_2.start").alias("month_first_start"),
    )


def dropped_columns(headers: DataFrame, gas_headers: DataFrame) -> DataFrame:
    """List column names missing from the catalogue, with any near match that suggests a typo."""
    normalized_name = normalize_column_name(F.col("header_text")).alias("loose_name")
    known_headers = gas_headers.groupBy(normalized_name).agg(
        F.min("header_text").alias("near_match")
    )
    return (
        value_columns(headers)
        .filter("header_text <> ''")
        .groupBy("header_text")
        .agg(F.count_distinct("run_id").alias("n_logs"))
        .join(gas_headers, "header_text", "left_anti")
        .select("*", normalized_name)
        .join(known_headers, "loose_name", "left")
        .select("header_text", "n_logs", "near_match")
    )


def profile_gas_cells(gas_cells: DataFrame) -> DataFrame:
    """Profile each log's gas columns, counting finite, non-finite, empty and unparseable cells."""
    channel_keys = ["run_id", "column_no", "gas"]
    number = F.col("number")
    invalid_text = F.when(number.isNull(), null_if_empty(strip(F.col("cell"))))
    stats_by_invalid_text = (
        gas_cells.withColumn("number", parse_number(F.col("cell")))
        .groupBy(*channel_keys, invalid_text.alias("junk"))
        .agg(
            F.count_if(number.isNull()).alias("n_null"),
            F.count_if(is_finite(number)).alias("n_finite"),
            F.count_if(~is_finite(number)).alias("n_nonfinite"),
            F.min(finite_or_null(number)).alias("min_value"),
            F.max(finite_or_null(number)).alias("max_value"),
        )
    )
    is_invalid = F.col("junk").isNotNull()
    n_null = F.col("n_null")
    return stats_by_invalid_text.groupBy(channel_keys).agg(
        F.sum(F.when(is_invalid, 0).otherwise(n_null)).alias("n_empty"),
        F.sum("n_finite").alias("n_finite"),
        F.sum("n_nonfinite").alias("n_nonfinite"),
        F.sum(F.when(is_invalid, n_null).otherwise(0)).alias("n_junk"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.min(F.when(is_invalid, F.struct(-n_null, "junk")))["junk"].alias("top_junk"),
    )
