"""Helpers for running a workload in a subprocess and parsing task metrics from its event log."""

import json
import subprocess
import sys
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession

from soilbreath.session import build_session


class Task(NamedTuple):
    group: str | None
    stage: int
    rows_scanned: int
    rows_fetched: int
    bytes_shuffled: int


def build_event_log_session(
    folder: str, broadcast_threshold: str, n_partitions: int
) -> SparkSession:
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": str(n_partitions),
            "spark.sql.autoBroadcastJoinThreshold": broadcast_threshold,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": folder,
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
        },
    )


def run_workload(module: str, folder: Path) -> list[Task]:
    command = [sys.executable, "-m", module, str(folder)]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=900)
    return read_tasks(folder)


def read_tasks(folder: Path) -> list[Task]:
    job_group_by_stage, tasks = {}, []
    for event in map(
        json.loads, next(folder.glob("local-*")).read_bytes().splitlines()
    ):
        if event["Event"] == "SparkListenerJobStart":
            job_group = event["Properties"].get("spark.jobGroup.id")
            job_group_by_stage |= dict.fromkeys(event["Stage IDs"], job_group)
        elif metrics := event.get("Task Metrics"):
            tasks.append(
                Task(
                    job_group_by_stage[event["Stage ID"]],
                    event["Stage ID"],
                    metrics["Input Metrics"]["Records Read"],
                    metrics["Shuffle Read Metrics"]["Total Records Read"],
                    metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"],
                )
            )
    return tasks
