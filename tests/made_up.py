"""Test data builders. All logs, readings, settings and faults are synthetic."""

import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from soilbreath.gases import default_gas_headers, default_gas_masses
from soilbreath.operators.statistics import METRICS
from soilbreath.sources.archive import SCHEMAS

# 30 minutes before the daylight saving gap in the test session's time zone.
START_TIME = datetime(2025, 3, 30, 0, 30)


def timestamp_at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def create_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(DataType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, rows), SCHEMAS[name])


def run(run_id: int, **overrides) -> dict:
    return {
        "run_id": run_id,
        "total_cycles": 2,
        "samples_per_cycle": 2,
        "minutes_per_sample": 3,
        "discard_minutes": 1,
        "flow_rate": 1.0,
        "soil_surface_area": 1.0,
        "blank_mode": "multiplexed",
        "blank_index": 1,
        **overrides,
    }


def make_reading(run_id: int, seq: int, minutes: float | None, **columns) -> dict:
    timestamp = None if minutes is None else timestamp_at(minutes)
    return {
        "run_id": run_id,
        "seq": seq,
        "datetime": timestamp,
        "received_at": timestamp or START_TIME,
        **columns,
    }


def lines(
    file_id: int, texts: Sequence[str], step: int = 1, id_column: str = "run_id"
) -> list[dict]:
    return [
        {id_column: file_id, "line_no": i * step, "line_text": t}
        for i, t in enumerate(texts)
    ]


def make_log_lines(
    headers: Sequence[str] = ("NO Conc", "CO2 (ppm)"),
    time_format: str = "%Y-%m-%d %H:%M:%S",
    separator: str = ",",
    minutes: Iterable[float] = range(60),
    start: datetime = START_TIME,
    junk: Sequence[str] = (),
) -> list[str]:
    """Return a header and one line per given minute, drawing about 10% of values from `junk`."""
    rng = random.Random(repr((headers, time_format)))

    def make_cell() -> str:
        return (
            rng.choice(junk)
            if junk and rng.random() < 0.1
            else f"{rng.uniform(-1, 9):.5f}"
        )

    timestamps = [(start + timedelta(minutes=m)).strftime(time_format) for m in minutes]
    rows = [
        ["Time", *headers],
        *([ts, *(make_cell() for _ in headers)] for ts in timestamps),
    ]
    return [separator.join(row) for row in rows]


def config_text(**overrides) -> str:
    settings = run(0, **overrides)
    schedule_keys = (
        "total_cycles",
        "samples_per_cycle",
        "minutes_per_sample",
        "discard_minutes",
    )
    return "\n".join(
        [
            "[samples]",
            *(f"{key} = {settings[key]}" for key in schedule_keys),
            "[flux-calculation]",
            *(f"{key} = {settings[key]}" for key in ("flow_rate", "soil_surface_area")),
            f"[blank]\nmode = '{settings['blank_mode']}'\nindex = {settings['blank_index']}",
        ]
    )


def write_text_files(lines_df: DataFrame, folder: Path) -> str:
    """Write a small (id, line number, text) DataFrame to one file per id, varying the extension."""
    folder.mkdir(exist_ok=True)
    for file_id, _, text in sorted(lines_df.collect()):
        extension = [".csv", ".dat", ".log", ""][file_id % 4]
        with open(folder / f"{file_id}{extension}", "a", encoding="utf-8") as file:
            file.write(text + "\n")
    return str(folder)


def write_fleet_archive(spark: SparkSession, folder: Path) -> None:
    """Write model training data: runs with known schedules, smooth emissions and labelled faults.

    Some readings are missing, duplicated or have null timestamps, and some labels are null.
    """
    rng = random.Random(11)
    runs, readings, labels = [], [], []
    for run_id in range(60):
        slot_minutes, n_samples = rng.choice([(5, 4), (6, 3), (10, 2), (10, 3)])
        blank = rng.randint(1, n_samples)
        schedule = {"minutes_per_sample": slot_minutes, "samples_per_cycle": n_samples}
        runs.append(
            run(
                run_id, total_cycles=8, discard_minutes=2, blank_index=blank, **schedule
            )
        )
        amplitudes = {
            sample: rng.uniform(2, 9) for sample in range(1, n_samples + 1)
        } | {blank: 0}
        level = 0.0
        for slot in range(8 * n_samples):
            cycle, sample = slot // n_samples + 1, slot % n_samples + 1
            [fault] = rng.choices(
                [None, "frozen", "noisy", "patchy", "dead"], [80, 6, 6, 6, 2]
            )
            label = {
                "faulty": None if slot == 5 else bool(fault),
                "held_out": rng.random() < 0.3,
            }
            labels.append(
                {"run_id": run_id, "cycle_no": cycle, "sample_no": sample, **label}
            )
            for seq in range(slot * slot_minutes, (slot + 1) * slot_minutes):
                if fault != "frozen" and seq % slot_minutes:
                    level += 0.85 * (amplitudes[sample] * 0.85**cycle - level)
                noise_std = {"frozen": 0, "noisy": 0.8}.get(fault, 0.05)
                null_rate = {"patchy": 0.6, "dead": 1}.get(fault, 0.01)
                cells = {
                    gas: (
                        None
                        if rng.random() < null_rate
                        else rng.gauss(sign * level, noise_std)
                    )
                    for gas, sign in [("co2_ppm", 1), ("no_ppm", 1), ("o3_ppm", -1)]
                }
                minutes = None if seq and rng.random() < 0.01 else seq
                [n_copies] = rng.choices([1, 2, 0], [96, 2, 2 if seq else 0])
                readings += [make_reading(run_id, seq, minutes, **cells)] * n_copies
    for name, rows in {
        "runs": runs,
        "readings": readings,
        "slot_reviews": labels,
    }.items():
        pq.write_table(create_arrow_table(name, rows), folder / f"{name}.parquet")
    pq.write_table(default_gas_masses(spark).toArrow(), folder / "gas_masses.parquet")


def write_edge_case_archive(spark: SparkSession, folder: Path) -> None:
    """Write a small archive that covers many data quality issues.

    Many sequence and line numbers increase in steps of thousands, so that even short runs span
    several of the blocks used to partition long runs.
    """
    rng = random.Random(7)
    logs = _make_edge_case_logs()
    custom_headers = {"Water Vapour / ppm (cal)": "H2O", "HNO3 (ppt)": "HNO3"}
    tables = {
        "runs": _make_edge_case_runs(rng, logs),
        "readings": _make_edge_case_readings(rng),
        "log_lines": [
            line
            for run_id, texts in logs.items()
            for line in lines(run_id, texts, 3001 ** (run_id % 3))
        ],
        "report_lines": _make_edge_case_reports(rng),
        "config_files": _make_edge_case_configs(),
        "chambers": _make_edge_case_chambers(rng),
        "slot_reviews": [],
        "gas_headers": default_gas_headers(spark).toArrow().to_pylist()
        + [
            {"header_text": header, "gas": gas}
            for header, gas in custom_headers.items()
        ],
        "gas_masses": default_gas_masses(spark)
        .where("gas <> 'O3'")
        .toArrow()
        .to_pylist(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(create_arrow_table(name, rows), folder / f"{name}.parquet")


def _make_edge_case_runs(rng: random.Random, logs: dict) -> list[dict]:
    overrides_by_run = {
        1: {"total_cycles": 14},
        2: {"blank_mode": "single", "blank_index": 2},
        3: {"blank_mode": "single", "blank_index": 7},
        4: {"discard_minutes": -1, "flow_rate": -0.5},
        5: {"blank_index": 99},
        6: {"soil_surface_area": 0.0, "minutes_per_sample": 0},
        7: {"blank_mode": "Single", "flow_rate": math.nan, "total_cycles": None},
        8: {"discard_minutes": 6},
        9: {"experiment_id": None, "analyser_id": None},
        102: {"blank_mode": "single", "file_name": None},
        103: {"total_cycles": 2, "file_name": "../odd: name.v2 [ü].txt"},
        104: {"soil_surface_area": -1.0},
    }
    return [
        run(run_id, total_cycles=7, samples_per_cycle=3, minutes_per_sample=6)
        | {
            "experiment_id": run_id // 3,
            "analyser_id": rng.randrange(6),
            "site": rng.choice(["North", "all", "unknown", None]),
            "file_name": "tray.1.csv",
            "flow_rate": rng.uniform(0.1, 2),
        }
        | overrides_by_run.get(run_id, {})
        for run_id in [*range(1, 17), 18, 19, 20, 99, *logs.keys() - {105}]
    ]


def _make_edge_case_readings(rng: random.Random) -> list[dict]:
    rows = [make_reading(18, 5, None, no_ppm=1.0), make_reading(19, 0, 3, no_ppm=1.0)]
    rows += [make_reading(20, seq, seq) for seq in range(20)]
    for run_id in range(1, 18):
        gases = [
            "co2_ppm",
            "no_ppm",
            "noy_ppm",
            "noy_no_ppm",
            "n2o_ppm",
            "hono_ppb",
            "o3_ppm",
        ]
        gases, values = gases[: 3 + run_id % 5], {}
        step = 3001 ** (run_id % 2)
        offset = rng.choice([0, 0.5, 1, 20.25, 60 * 24 * 3])
        for i in range(600 if run_id == 1 else 130):
            if rng.random() < 0.03 or (run_id % 4 == 0 and 35 <= i < 43 + run_id):
                continue
            level = (
                (i // 6 % 3)
                * (2 + math.sin(i / 40 + run_id))
                * (1 - 0.5 ** (i % 6 + 1))
            )
            if not 60 < i < 66 + run_id or not values:
                values = {
                    gas: level + rng.gauss(0, 0.05) + (rng.random() < 0.02)
                    for gas in gases
                }
            cells = {
                gas: None if rng.random() < 0.06 else value
                for gas, value in values.items()
            }
            if run_id == 10:
                cells["no_ppm"] = 0.1
            if run_id == 11 and i % 18 < 6:
                cells["no_ppm"] = None
            [clock_skew] = rng.choices([0, None, 1, 25.5], [90, 3, 4, 3])
            minutes = None if clock_skew is None else offset + i - clock_skew
            row = make_reading(run_id, (i - 3) * step, minutes, **cells)
            if rng.random() < 0.02 or (i, run_id % 5) == (0, 2):
                row["received_at"] += timedelta(minutes=rng.choice([60, 61, 3000]))
            rows += [row] * rng.choices([1, 2, 5], [95, 4, 1])[0]
    return [*rows, make_reading(12, 10**12, None, ch4_ppm=1.0)]


def _make_edge_case_logs() -> dict[int, list[str]]:
    dirty_values = [
        "",
        " ",
        "n/a",
        "1d",
        "0x1p3",
        "1_0",
        "\xa01.5 ",
        "+.5E-1",
        "7.",
        "1e",
        '"2.5"',
        "−1",
    ]
    base_log = make_log_lines(junk=dirty_values)
    before_midnight = datetime(2025, 4, 3, 23, 30)
    quoted_log = [line.replace(",", ',"a, ""b"" µ",', 1) for line in base_log]
    logs = [
        base_log,
        [
            "Export, unit 7",
            "",
            "12",
            *make_log_lines(separator="\t", junk=[*dirty_values, "NaN", "-inf"]),
        ],
        make_log_lines(
            [" NO2 (ppb)\xa0", "Lamp", "Water Vapour / ppm (cal)"],
            "%m/%d/%Y %I:%M:%S %p",
        ),
        make_log_lines(
            ["NOY-NO Conc", "O3 / ppm (cal)", "no conc"],
            "%d/%m/%Y %H:%M",
            start=before_midnight,
        ),
        make_log_lines(time_format="%m/%d/%Y %H:%M", start=before_midnight),
        make_log_lines(
            time_format="%m/%d/%Y %H:%M", start=before_midnight - timedelta(hours=5)
        ),
        make_log_lines(
            time_format="%Y/%m/%d %H:%M:%S", minutes=[0, -1.5, 0, 0, *range(40), 39, 39]
        ),
        [
            *quoted_log[:9],
            "",
            ",,1,2",
            quoted_log[9][:19],
            quoted_log[10] + ",x,y",
            *quoted_log[10:],
            "",
        ],
        [*base_log[:5], *('"' + line.replace(",", '",', 1) for line in base_log[5:])],
        ["\t" * 50, "," * 30, *base_log],
        [*["note"] * 150, *base_log],
        make_log_lines(["Water Vapour / ppm (cal)", ""]),
        ["\t" * 51, *base_log],
        make_log_lines(separator=";"),
        base_log[1:],
        base_log[:3],
        [*base_log[:30], *base_log[:1], *base_log[30:]],
        make_log_lines(minutes=[*range(30), *range(90, 120)]),
        make_log_lines(time_format="%d.%m.%Y %H:%M:%S"),
        make_log_lines(["Lamp", "NO  Conc"]),
        make_log_lines(["HNO3 (ppt)", "NO Conc"]),
        make_log_lines(["NO2 (ppb)", "NO2 / ppm (cal)"]),
        [""],
    ]
    return dict(enumerate(logs, 100))


def _make_edge_case_reports(rng: random.Random) -> list[dict]:
    def make_report(
        gases: Sequence[str], extra_columns: Sequence[str] = (), n_dropped: int = 0
    ) -> list[str]:
        columns = [f"{gas}_{metric}" for metric in METRICS for gas in gases]
        columns = [*columns[: len(columns) - n_dropped], *extra_columns]
        cells = [
            "1.5",
            "1.50",
            "-2",
            "0",
            "-0.0",
            "3e2",
            " 4 ",
            "",
            "NaN",
            "inf",
            "typo",
        ]
        rows = [
            [rng.choice(["1", "2", "+3", "2.0", ""]), "2", rng.choice(["", " 1 May"])]
            + rng.choices(cells, k=len(columns) - rng.choice([0, 0, 0, 2]))
            for _ in range(30)
        ]
        header = ["cycle", "sample", "datetime", *columns]
        return [",".join(row) for row in [header, *rows, [], rows[0]]]

    reports = [
        make_report(["NO", "NOY-NO"]),
        make_report(
            ["NOY-NO", "CO2", "NO"], extra_columns=["NO_flux", "NO_flux_corrected"]
        ),
        make_report(["CO2"], n_dropped=1),
        make_report(["CO2"])[:1],
        ["", *make_report(["CO2"])],
    ]
    return [
        line
        for i, report in enumerate(reports)
        for line in lines(i, report, 3001**i, "report_id")
    ]


def _make_edge_case_configs() -> list[dict]:
    files = [
        (1, 1, 0, config_text(minutes_per_sample=5)),
        (2, 1, 5, config_text(minutes_per_sample=4, total_cycles=40)),
        (3, 1, 9, config_text(soil_surface_area=0)),
        (4, 6, 0, config_text(total_cycles=8)),
        (5, 6, 0, config_text(total_cycles=9)),
        (6, 17, 0, config_text()),
        (6, 17, 0, config_text()),
        (7, 7, 0, "[samples"),
        (8, 7, 0, None),
    ]
    return [
        {
            "config_id": config_id,
            "run_id": run_id,
            "saved_at": timestamp_at(minutes),
            "config_text": text,
        }
        for config_id, run_id, minutes, text in files
    ]


def _make_edge_case_chambers(rng: random.Random) -> list[dict]:
    treatments = {
        2: ["control", " Control\xa0", "CONTROL", None],
        3: ["urea", "Urea ", "lime", ""],
    }
    return [
        {
            "experiment_id": experiment_id,
            "sample_no": sample,
            "treatment": rng.choice(names),
            "soil_temp_c": (
                math.nan if (experiment_id, sample) == (1, 3) else rng.uniform(5, 30)
            ),
            "moisture_pct": rng.uniform(10, 40),
        }
        for experiment_id in range(6)
        for sample, names in treatments.items()
    ]
