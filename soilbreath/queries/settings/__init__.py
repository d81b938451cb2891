"""Queries on run settings and saved config files."""

from pyspark.sql import DataFrame, SparkSession

from soilbreath.jobs.settings import SettingsStore
from soilbreath.operators.settings import load_configs
from soilbreath.scale.ranges import balanced_range_filters
from soilbreath.scale.scratch import scratch_path
from soilbreath.sources.archive import Archive


def load_config_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each saved config file into typed settings, or report why it is invalid."""
    return load_configs(Archive(spark, data_dir)["config_files"])


def merge_run_settings(
    spark: SparkSession,
    data_dir: str,
    output_folder: str | None = None,
    n_batches: int = 2,
) -> DataFrame:
    """Merge all config files into the stored settings in batches and report what changed."""
    archive = Archive(spark, data_dir)
    store = SettingsStore(spark, output_folder or scratch_path(spark))
    store.seed(archive["runs"])
    config_files = archive["config_files"]
    for batch_filter in balanced_range_filters(config_files, "config_id", n_batches):
        store.merge(config_files.filter(batch_filter))
    return store.compared_with(archive["runs"])
