"""Reader for archives: folders with one Parquet table, `<name>.parquet`, per record type."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from soilbreath.config import SETTINGS_SCHEMA
from soilbreath.gases import FEED_CHANNELS

SCHEMAS = {
    "runs": (
        "run_id BIGINT, experiment_id BIGINT, analyser_id BIGINT, site STRING, file_name STRING, "
        + SETTINGS_SCHEMA
    ),
    "readings": (
        "run_id BIGINT, seq BIGINT, datetime TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
        + ", ".join(f"{channel.column} DOUBLE" for channel in FEED_CHANNELS)
    ),
    "log_lines": "run_id BIGINT, line_no BIGINT, line_text STRING",
    "report_lines": "report_id BIGINT, line_no BIGINT, line_text STRING",
    "config_files": "config_id BIGINT, run_id BIGINT, saved_at TIMESTAMP_NTZ, config_text STRING",
    "chambers": (
        "experiment_id BIGINT, sample_no BIGINT, treatment STRING, "
        "soil_temp_c DOUBLE, moisture_pct DOUBLE"
    ),
    "slot_reviews": (
        "run_id BIGINT, cycle_no BIGINT, sample_no BIGINT, faulty BOOLEAN, held_out BOOLEAN"
    ),
    "gas_headers": "header_text STRING, gas STRING",
    "gas_masses": "gas STRING, atom STRING, molar_mass DOUBLE",
}


@dataclass(frozen=True)
class Archive:
    """Access to tables by name, as in `archive["readings"]`. Only requested tables must exist."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
