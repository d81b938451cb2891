"""Run the log jobs on synthetic logs with broadcast joins disabled, one named job group per job.

Takes a directory for the Spark event log and the jobs' files.
"""

import random
import sys
from pathlib import Path
from soilbreath.scale.scratch import materialize
from soilbreath.sources.text_reader import read_folder
from tests.made_up import timestamp_at, run, table

N_LOGS, N_LINES = 60, 240


def write_logs(folder: Path) -> str:
    folder.mkdir()
    rng = random.Random(0)
    for run_id in range(N_LOGS):
        rows = [
            [
                "Time",
                "NO Conc",
                "NOY Conc",
                "CO2 (ppm)",
                "NO2 (ppb)",
                "Lamp",
                "Pressure",
            ]
        ]
        for minute in range(run_id * 1000, run_id * 1000 + N_LINES - 1):
            rows.append(
                [
                    str(timestamp_at(minute)),
                    *(f"{rng.uniform(0, 400):.5f}" for _ in range(6)),
                ]
            )
        (folder / f"{run_id}.csv").write_text("\n".join(map(",".join, rows)))
    return str(folder)
