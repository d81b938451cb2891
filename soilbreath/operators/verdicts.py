"""Validate logs and assign error codes to those that can't be processed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilbreath.operators.clock import choose_time_formats
from soilbreath.operators.settings import validate_settings

PROFILE_COLUMNS = [
    "separator",
    "first_data_line",
    "format_no",
    "origin",
    "channels",
    "error",
]
DUPLICATE_RUN_ID = "duplicate_run_id"


def profile_logs(log_metadata: DataFrame, time_formats: Sequence[int]) -> DataFrame:
    """Add the columns needed to parse each log, or the first `error` that prevents parsing.

    `log_metadata` has one row per log with its data start, time format results and channels.
    """
    error = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("format_no").isNull(), "bad_time")
        .when(F.col("channels").isNull(), "no_gas")
        .when(F.col("unknown_unit"), "unknown_unit")
        .when(F.col("duplicate_gas"), "duplicate_gas")
    )
    return choose_time_formats(log_metadata, time_formats).withColumn("error", error)


def validate_logs(profiles: DataFrame, runs: DataFrame) -> DataFrame:
    """Return `n_lines`, `readable` and any parsing or settings `error` for each log."""
    validated_runs = validate_settings(runs).select("run_id", "valid")
    settings_error = F.when(F.col("valid").isNull(), "no_settings").when(
        ~F.col("valid"), "bad_settings"
    )
    return profiles.join(validated_runs, "run_id", "left").select(
        "run_id",
        "n_lines",
        F.col("error").isNull().alias("readable"),
        F.coalesce("error", settings_error).alias("error"),
    )


def validate_files(files: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the validation result, name and path of each file, including files with no lines.

    Files whose names map to the same run ID can't be matched unambiguously to that run's settings.
    """
    is_ambiguous = F.col("shares_number") & (F.col("error") == "no_settings")
    return files.join(validation_results, "run_id", "left").select(
        "run_id",
        F.zeroifnull("n_lines").alias("n_lines"),
        F.coalesce("readable", F.lit(False)).alias("readable"),
        F.coalesce("read_error", F.when(is_ambiguous, DUPLICATE_RUN_ID), "error").alias(
            "error"
        ),
        "file_name",
        "file_path",
    )
