"""Upsert run settings from the config files saved after each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soilbreath.config import SETTING_COLUMNS
from soilbreath.operators.settings import load_configs, validate_settings
from soilbreath.scale.scratch import materialize
from soilbreath.sources.stored_table import StoredTable

_VERSION = ["saved_at", "config_id"]


class SettingsStore:
    """Stores one row per run in `settings`, and invalid config files in `rejected_configs`.

    Each row tracks its source file, so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, output_folder: str):
        self.settings = StoredTable(spark, f"{output_folder}/settings")
        self.rejected = StoredTable(spark, f"{output_folder}/rejected_configs")

    def seed(self, runs: DataFrame) -> None:
        """Initialize the settings from the run register, unless the store already exists."""
        if not self.settings.exists():
            null_version = {
                "saved_at": F.lit(None).cast("timestamp_ntz"),
                "config_id": F.lit(None).cast("long"),
            }
            settings = runs.select("run_id", *SETTING_COLUMNS)
            self.settings.replace_all(settings.withColumns(null_version))

    def merge(self, config_files: DataFrame) -> None:
        """Upsert each run's latest valid config if it is newer than the stored version."""
        configs = materialize(
            validate_settings(load_configs(config_files)).withColumn(
                "reason", F.coalesce("error", F.when(~F.col("valid"), "bad_settings"))
            )
        )
        rejected = configs.filter("reason IS NOT NULL").selectExpr(
            "run_id",
            *_VERSION,
            "reason",
            "IF(error IS NULL, bad_settings, NULL) AS bad_settings",
        )
        self.rejected.replace(rejected.select("config_id"), rejected)

        stored = self.settings.read()
        current_versions = stored.select("run_id", F.struct(*_VERSION).alias("current"))
        # Nulls sort first, so any file is newer than settings seeded from the run register.
        upserts = materialize(
            configs.filter("reason IS NULL")
            .groupBy("run_id")
            .agg(F.max(F.struct(*_VERSION, *SETTING_COLUMNS)).alias("newest"))
            .select("run_id", "newest.*")
            .join(current_versions, "run_id", "left")
            .filter(
                F.col("current").isNull() | (F.struct(*_VERSION) > F.col("current"))
            )
            .select(stored.columns)
        )
        self.settings.replace(upserts.select("run_id"), upserts)

    def compared_with(self, runs: DataFrame) -> DataFrame:
        """Return the stored settings with an `action` describing the change relative to `runs`.

        The action is 'inserted', 'updated' or 'unchanged'.
        """
        settings = F.struct(*SETTING_COLUMNS)
        action = (
            F.when(F.col("registered").isNull(), "inserted")
            .when(F.col("registered").eqNullSafe(settings), "unchanged")
            .otherwise("updated")
        )
        return (
            self.settings.read()
            .join(runs.select("run_id", settings.alias("registered")), "run_id", "left")
            .select("run_id", *SETTING_COLUMNS, "config_id", action.alias("action"))
        )
