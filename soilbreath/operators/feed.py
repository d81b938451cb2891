"""Transform readings from the live feed, which has one column per gas and may contain duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soilbreath.functions.numbers import moles_per_litre
from soilbreath.functions.times import add_minutes
from soilbreath.gases import FEED_CHANNELS, UNIT_SCALES, FeedChannel

READING_KEY = ["run_id", "seq"]
GAS_COLUMNS = [channel.column for channel in FEED_CHANNELS]
LATE_AFTER_MINUTES = 60


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate on `READING_KEY`. Any number of duplicates are combined before the shuffle."""
    return readings.dropDuplicates(READING_KEY)


def timed_readings(readings: DataFrame) -> DataFrame:
    """Return deduplicated readings with a non-null timestamp."""
    return deduplicate_readings(readings.filter("datetime IS NOT NULL"))


def is_late() -> Column:
    """Return whether a reading arrived over an hour after its event time; false if that is null."""
    deadline = add_minutes(F.col("datetime"), LATE_AFTER_MINUTES)
    return F.coalesce(F.col("received_at") > deadline, F.lit(False))


def measured_gases_bitmask() -> Column:
    """Aggregate `measured`, a bitmask of the gas columns with any non-null value in the group."""
    bits = [
        f"IF({column} IS NULL, 0, {1 << bit})" for bit, column in enumerate(GAS_COLUMNS)
    ]
    return F.bit_or(F.expr(" + ".join(bits))).alias("measured")


def feed_channels(gases: Sequence[str] | None = None) -> list[FeedChannel]:
    """Return the feed channels for the given gases, or all channels by default."""
    return [
        channel for channel in FEED_CHANNELS if gases is None or channel.gas in gases
    ]


def unpivot_gas_values(
    readings: DataFrame, gases: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot to one row per reading and non-null gas column, with `value` in its original unit.

    `channel` is the index of the row's `gas` in `feed_channels(gases)`.
    """
    return _unpivot(readings, gases).filter("value IS NOT NULL")


def gas_concentrations(readings: DataFrame) -> DataFrame:
    """Return `gas` and `concentration` in mol/L for each reading and non-null gas column."""
    return to_concentration(unpivot_gas_values(readings))


def measured_concentrations(readings: DataFrame) -> DataFrame:
    """Return one row per reading and gas in its run's `measured` bitmask, including null values."""
    is_measured = F.getbit("measured", "channel") == 1
    return to_concentration(_unpivot(readings).filter(is_measured)).drop("measured")


def to_concentration(values: DataFrame) -> DataFrame:
    """Convert `channel` and `value` from `unpivot_gas_values` on all gases to `concentration`."""
    scale = F.lit([UNIT_SCALES[channel.unit] for channel in FEED_CHANNELS])[
        F.col("channel")
    ]
    concentration = moles_per_litre(F.col("value"), scale)
    return values.withColumn("concentration", concentration).drop("channel", "value")


def _unpivot(readings: DataFrame, gases: Sequence[str] | None = None) -> DataFrame:
    channels = feed_channels(gases)
    values = F.expr(f"posexplode(array({', '.join(c.column for c in channels)}))")
    return (
        readings.select("*", values.alias("channel", "value"))
        .drop(*GAS_COLUMNS)
        .withColumn("gas", F.lit([c.gas for c in channels])[F.col("channel")])
    )
