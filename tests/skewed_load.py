"""Run the main pipelines on skewed synthetic data: one run, almost entirely in two overrun slots.

A third of the feed rows are duplicates of one reading. Takes the Spark event log directory.
"""

import sys

from soilbreath.gases import default_gas_masses
from soilbreath.operators.feed import GAS_COLUMNS
from soilbreath.plans import FeedPlan, LogPlan
from soilbreath.quality.feed import feed_health
from tests.event_log import build_event_log_session
from tests.made_up import run, table


def main(event_log_dir: str) -> None:
    spark = build_event_log_session(
        event_log_dir, broadcast_threshold="1k", n_partitions=8
    )
    runs_df = table(spark, "runs", [run(1)])
    masses_df = default_gas_masses(spark)
    timestamp_expr = "TIMESTAMP_NTZ '2025-01-01 00:00:00' + INTERVAL '1' MINUTE * id"
    readings_df = (
        spark.range(60_000)
        .selectExpr("least(id, 40000) AS id", "1 + id DIV 1000000 AS run_id")
        .selectExpr(
            "run_id",
            "id * 100 AS seq",
            f"{timestamp_expr} AS datetime",
            f"{timestamp_expr} AS received_at",
            *[f"sin(id) AS {column}" for column in GAS_COLUMNS],
        )
    )
    lines_df = spark.range(40_000).selectExpr(
        "1 + id DIV 1000000 AS run_id",
        "id * 100 AS line_no",
        f"IF(id = 0, 'Time,NO Conc', concat(string({timestamp_expr}), ',', sin(id))) AS line_text",
    )
    log_plan = LogPlan(lines_df)
    for result_df in (
        FeedPlan.of(readings_df, runs_df).flux(masses_df).metrics,
        feed_health(readings_df),
        log_plan.standardized,
        log_plan.flux(runs_df, masses_df).reported,
    ):
        result_df.write.format("noop").mode("append").save()
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1])
