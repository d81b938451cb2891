"""Flag blank readings and apply blank correction by subtracting their mean.

In a multiplexed run the blank is one sample of every cycle; in a single run it is one whole cycle.
In both modes `blank_cycle` identifies the cycle in which a row's blank is measured, so they share
one aggregation and one join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilbreath.scale.salting import join_lookup

MULTIPLEXED, SINGLE = BLANK_MODES = ("multiplexed", "single")


def mark_blanks(df: DataFrame) -> DataFrame:
    """Add `is_blank` and `blank_cycle` to slot-labelled rows with `blank_mode` and `blank_index`."""
    is_multiplexed = F.col("blank_mode") == MULTIPLEXED
    cycle = F.col("cycle")
    blank_index = F.col("blank_index")
    return df.withColumns(
        {
            "is_blank": F.when(is_multiplexed, F.col("sample")).otherwise(cycle)
            == blank_index,
            "blank_cycle": F.when(is_multiplexed, cycle).otherwise(blank_index),
        }
    )


def join_blank_stats(slots: DataFrame, blank_stats: DataFrame) -> DataFrame:
    """Left join non-blank slots to their blank's statistics, which are null if there is no blank.

    Adds `flux_blank_avg`, `flux_blank_std`, `blank_n_rows` and `blank_n_values`.
    """
    blanks = blank_stats.select(
        "run_id",
        F.col("cycle").alias("blank_cycle"),
        "gas",
        F.col("n_rows").alias("blank_n_rows"),
        F.col("n_values").alias("blank_n_values"),
        "flux_blank_avg",
        "flux_blank_std",
    )
    join_keys = ["run_id", "blank_cycle", "gas"]
    return join_lookup(slots.filter("NOT is_blank"), blanks, join_keys, "cycle", "left")


def subtract_blank(df: DataFrame) -> DataFrame:
    """Add `flux_corrected` as `flux` minus `flux_blank_avg`. The result may be negative."""
    return df.withColumn("flux_corrected", F.col("flux") - F.col("flux_blank_avg"))
