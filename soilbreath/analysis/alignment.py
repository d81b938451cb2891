"""Time alignment of readings from analysers that run concurrently."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soilbreath.functions.numbers import quotient
from soilbreath.functions.times import micros_since_year_one
from soilbreath.operators.feed import feed_channels, unpivot_gas_values, timed_readings
from soilbreath.scale.salting import join_lookup, with_group_aggregates
from soilbreath.scale.scratch import materialize, materialize_lookup


def align_analysers(
    readings: DataFrame,
    runs: DataFrame,
    gases: Sequence[str] | None = None,
    max_lag_seconds: int = 60,
) -> DataFrame:
    """Match each reading to the nearest in time from every higher-numbered run of its experiment.

    Runs are joined on time buckets in which both measured the gas instead of being cross joined,
    so the cost scales with the number of matches even when a station has thousands of runs.
    """
    max_lag_micros = max_lag_seconds * 1_000_000
    gas_columns = [channel.column for channel in feed_channels(gases)]
    run_id, time = F.col("run_id"), F.col("time")
    experiment_runs = materialize_lookup(
        with_group_aggregates(
            runs.filter("experiment_id IS NOT NULL").select("run_id", "experiment_id"),
            ["experiment_id"],
            "run_id",
            first_run=(F.min, run_id),
            last_run=(F.max, run_id),
        )
    )
    pairable_runs = experiment_runs.filter("first_run < last_run")
    points = materialize(
        join_lookup(timed_readings(readings), pairable_runs, ["run_id"], "seq").select(
            *experiment_runs.columns,
            "seq",
            micros_since_year_one(F.col("datetime")).alias("time"),
            *gas_columns,
        )
    )

    def time_bucket(micros: Column) -> Column:
        return quotient(micros, 2 * max_lag_micros)

    # Each bucket holds one candidate per run and timestamp within the maximum lag. Deduplicating
    # by timestamp keeps the candidate list bounded even if an analyser's clock is stuck.
    seqs = [F.when(F.col(column).isNotNull(), F.col("seq")) for column in gas_columns]
    candidates = materialize(
        points.filter("run_id > first_run")
        .groupBy("experiment_id", run_id.alias("run_b"), "time")
        .agg(
            F.array(*map(F.min, seqs)).alias("seqs"),
            F.array(*map(F.min_by, gas_columns, seqs)).alias("values"),
        )
        .withColumn(
            "cell",
            F.explode(
                F.sequence(
                    time_bucket(time - max_lag_micros),
                    time_bucket(time + max_lag_micros),
                )
            ),
        )
        .groupBy("experiment_id", "cell", "run_b")
        .agg(F.collect_list(F.struct("time", "seqs", "values")).alias("candidates"))
    )
    left_points = points.filter("run_id < last_run").withColumn(
        "cell", time_bucket(time)
    )
    joined = join_lookup(
        left_points, candidates, ["experiment_id", "cell"], "seq"
    ).filter("run_id < run_b")

    def to_sortable_match(candidate: Column) -> Column:
        seq, value = (candidate[name][F.col("channel")] for name in ("seqs", "values"))
        lag = candidate["time"] - time
        fields = {"distance": F.abs(lag), "lag": lag, "seq_b": seq, "value_b": value}
        return F.when(
            seq.isNotNull(), F.struct(*[c.alias(name) for name, c in fields.items()])
        )

    return (
        unpivot_gas_values(joined, gases)
        .select(
            "*",
            F.inline(
                F.array(F.array_min(F.transform("candidates", to_sortable_match)))
            ),
        )
        .filter(F.col("distance") <= max_lag_micros)
        .select(
            run_id.alias("run_a"),
            "run_b",
            "gas",
            F.col("seq").alias("seq_a"),
            "seq_b",
            (F.col("lag") / 1e6).alias("lag_s"),
            (F.col("value") - F.col("value_b")).alias("difference"),
        )
    )
