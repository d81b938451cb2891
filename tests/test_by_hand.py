"""Test query boundary conditions on small synthetic inputs against hand-calculated results.

By default, a cycle is 30 minutes of blank followed by 30 minutes of one chamber, no readings are
discarded, and the settings make each flux equal to its reading in ppm.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from math import e, exp, sqrt

import pyarrow.parquet as pq
import pytest

from soilbreath.cli import QUERIES
from soilbreath.gases import FEED_CHANNELS, MOLAR_VOLUME
from soilbreath.operators.statistics import METRICS
from tests.made_up import create_arrow_table, timestamp_at, lines, make_reading, run

GASES = [channel.gas for channel in FEED_CHANNELS]


def runs(*run_ids: int, **overrides) -> list[dict]:
    defaults = {
        "total_cycles": 99,
        "minutes_per_sample": 30,
        "discard_minutes": 0,
        "experiment_id": 1,
    }
    return [
        run(i, flow_rate=MOLAR_VOLUME / 1000, **(defaults | overrides)) for i in run_ids
    ]


def make_feed_readings(minutes, values=None, run_id: int = 1) -> list[dict]:
    """Build NO readings at the given minute offsets, with sequence numbers starting at 0."""
    pairs = zip(minutes, values or [1] * len(minutes), strict=True)
    return [
        make_reading(run_id, seq, minute, no_ppm=value)
        for seq, (minute, value) in enumerate(pairs)
    ]


def make_cycle_readings(run_id: int = 1, **values_by_gas: list) -> list[dict]:
    """Build one cycle per value, each with a zero blank and one reading of that value."""
    rows = []
    for i, values in enumerate(zip(*values_by_gas.values())):
        rows.append(
            make_reading(run_id, 2 * i, 60 * i, **dict.fromkeys(values_by_gas, 0))
        )
        rows.append(
            make_reading(
                run_id, 2 * i + 1, 60 * i + 30, **dict(zip(values_by_gas, values))
            )
        )
    return rows


def make_log_rows(run_id: int, *data_lines: str, names: str = "NO Conc") -> list[dict]:
    return lines(run_id, [f"Time,{names}" + "," * 60, *data_lines])


SINGLE_SLOT_TABLES = {"readings": make_feed_readings([0, 30, 30, 31], [1, 3, 5, 7])}
EXPECTED_SLOT_STATS = (4, 2, 2 / sqrt(3))
REPORT_HEADER = "cycle,sample,datetime," + ",".join(
    f"NO_{metric}" for metric in METRICS
)
REPORT_ROWS = ["1,2,t,3,1,2,2,,1", "2,2,t,5,1,3,2.0,,3", "4,2,t,,,NaN,7,,"]
REPORT_TABLES = {
    "report_lines": lines(1, [REPORT_HEADER, *REPORT_ROWS], id_column="report_id")
}

# Query name -> (input tables, all expected rows).
CASES = {
    # A spread of exactly one hour is implausible. Gaps next to a null timestamp are not counted.
    "gap_spread": (
        {
            "readings": make_feed_readings([0, 1, 62])
            + make_feed_readings([0, 1, 61.5], run_id=2)
            + make_feed_readings([0, None, 2], None, 3)
        },
        [
            (1, 3, 2, 60, 3660, 3600, False),
            (2, 3, 2, 60, 3630, 3570, True),
            (3, 3, 0, None, None, None, False),
        ],
    ),
    "reading_gaps": (
        {"readings": make_feed_readings([1, 0.5, None]) * 2},
        [
            (1, 0, timestamp_at(1), None),
            (1, 1, timestamp_at(0.5), -30_000_000),
            (1, 2, None, None),
        ],
    ),
    # The overrun reading is assigned to sample 1, and timestamp ties are broken by sequence number.
    "order_readings": (
        {
            "readings": make_feed_readings([0, 30, 60, 30]),
            "runs": runs(1, total_cycles=1),
        },
        [
            (1, 0, timestamp_at(0), 1, 1, 1),
            (1, 1, timestamp_at(30), 1, 2, 3),
            (1, 2, timestamp_at(60), 1, 1, 2),
            (1, 3, timestamp_at(30), 1, 2, 4),
        ],
    ),
    "unpivot_metrics": (
        SINGLE_SLOT_TABLES,
        [
            (1, seq, timestamp_at(minute), 1, 2, "NO", metric, f"NO_{metric}", value)
            for seq, minute, flux in [(1, 30, 3), (2, 30, 5), (3, 31, 7)]
            for metric, value in zip(METRICS, [flux, 1, flux - 1, *EXPECTED_SLOT_STATS])
        ],
    ),
    # The second reading at minute 30 is included in the statistics but omitted from the report.
    "wide_report": (
        SINGLE_SLOT_TABLES,
        [
            (
                1,
                1,
                2,
                timestamp_at(minute),
                *(x if gas == "NO" else None for x in values for gas in GASES),
            )
            for minute, values in [
                (30, [3, 1, 2, *EXPECTED_SLOT_STATS]),
                (31, [7, 1, 6, *EXPECTED_SLOT_STATS]),
            ]
        ],
    ),
    "tidy_report": (
        REPORT_TABLES,
        [
            (1, 1, 1, "NO", 2, 2, 1),
            (1, 2, 2, "NO", 3, 2, 3),
            (1, 3, 4, "NO", None, 7, None),
        ],
    ),
    # Cycles 1 and 2 are grouped because their means are equal, despite different formatting.
    "error_bars": (
        REPORT_TABLES,
        [(1, "NO", 2, 1, 2, 1.5, 2, 0, 4), (1, "NO", 7, 3, 1, 4, None, None, None)],
    ),
    "mean_points": (REPORT_TABLES, [(1, "NO", 1, 1.5, 2), (1, "NO", 3, 4, 7)]),
    "audit_reports": (
        REPORT_TABLES,
        [
            (1, 1, 2, "NO", 1, 2, 2, False, 0),
            (1, 2, 2, "NO", 1, 2, 3, True, 1),
            (1, 4, 2, "NO", 1, 7, None, True, 0),
        ],
    ),
    # 60 seconds is within the match tolerance and 63 is not. Ties resolve to the earlier reading.
    "align_analysers": (
        {
            "readings": make_feed_readings([10, 20], [5, 5])
            + make_feed_readings([11, 9, 21.05], [2, 1, 3], 2)
        },
        [(1, 2, "NO", 0, 1, -60, 4)],
    ),
    "blank_drift": (
        {"readings": make_feed_readings([0, 30, 60, 120], [1, 99, 2, 6])},
        [(1, "NO", 3, 2, 2.5, 0.5)],
    ),
    # One hour at a mean flux of 3, then two hours at -2 spanning the missing cycle.
    "cumulative_emissions": (
        {"readings": make_cycle_readings(no_ppm=[2, 4, None, -8])},
        [(1, 2, "NO", 3, 180, -60, -1 / 3)],
    ),
    "detection_limits": (
        {
            "readings": make_feed_readings(
                [0, 1, 2, 30, 31, 60, 90], [0, 2, 4, 8, 10, 0, 1]
            )
        },
        [
            (1, 1, 2, "NO", 7, 6, True, sqrt(2 / 2 + 4 / 3)),
            (1, 2, 2, "NO", 1, None, None, None),
        ],
    ),
    # Hour 1 falls in the daylight saving gap in the session time zone.
    "diurnal_profile": (
        {
            "readings": make_cycle_readings(1, no_ppm=[2, 10])
            + make_cycle_readings(2, no_ppm=[4])
        },
        [("unknown", "NO", 1, 2, 2, 3, sqrt(2)), ("unknown", "NO", 2, 1, 1, 10, None)],
    ),
    # The last slot starts exactly at 00:00 on 1 April.
    "flux_rollup": (
        {
            "readings": make_cycle_readings(no_ppm=[2, *[None] * 46, 6]),
            "runs": runs(1, site="North"),
        },
        [
            ("NO", "site_month", "North", "2025-03", 1, 1, 2, 2, 2),
            ("NO", "site_month", "North", "2025-04", 1, 1, 6, 6, 6),
            ("NO", "month", "all", "2025-03", 1, 1, 2, 2, 2),
            ("NO", "month", "all", "2025-04", 1, 1, 6, 6, 6),
            ("NO", "site", "North", "all", 1, 2, 4, 2, 6),
            ("NO", "total", "all", "all", 1, 2, 4, 2, 6),
        ],
    ),
    "gas_correlations": (
        {
            "readings": make_cycle_readings(
                co2_ppm=[1, 2, 3], no_ppm=[2, 6, 4], ch4_ppm=[5, 5, 5]
            )
        },
        [
            (1, 2, "CH4", "CO2", 3, None, None),
            (1, 2, "CH4", "NO", 3, None, None),
            (1, 2, "CO2", "NO", 3, 0.5, 1),
        ],
    ),
    # The blank is interpolated between 1 at minute 10 and 7 at minute 70.
    "interpolated_blank_correction": (
        {"readings": make_feed_readings([0, 20, 30, 70, 90], [0, 2, 10, 7, 10])},
        [
            (1, 2, timestamp_at(30), 1, 2, "NO", 10, 3, 7),
            (1, 4, timestamp_at(90), 2, 2, "NO", 10, 7, 3),
        ],
    ),
    "nitrogen_budget": (
        {
            "readings": make_cycle_readings(
                n2o_ppm=[3], no_ppm=[2], nh3_ppm=[-1], noy_ppm=[50]
            )
        },
        [
            (1, 2, "N2O", 1, 6, 7, 0.75),
            (1, 2, "NH3", 1, -1, 7, None),
            (1, 2, "NO", 1, 2, 7, 0.25),
        ],
    ),
    # A 10-minute gap is interpolated and an 11-minute gap is not. The readings are scaled to mol/L.
    "resample_minutes": (
        {
            "readings": make_feed_readings(
                [0, 0.5, 10, 21], [x * 1e6 * MOLAR_VOLUME for x in (-1, 1, 10, 21)]
            )
        },
        [
            (1, "NO", timestamp_at(m), {0: 2, 10: 1, 21: 1}.get(m, 0), m)
            for m in [*range(11), 21]
        ],
    ),
    # The window excludes the slot exactly three hours earlier.
    "rolling_flux": (
        {"readings": make_cycle_readings(no_ppm=[1, 2, 3, 10])},
        [
            (1, 1, 2, "NO", timestamp_at(30), 1, 1, 1),
            (1, 2, 2, "NO", timestamp_at(90), 2, 2, 1.5),
            (1, 3, 2, "NO", timestamp_at(150), 3, 3, 2),
            (1, 4, 2, "NO", timestamp_at(210), 10, 3, 5),
        ],
    ),
    "settling_sensitivity": (
        {"readings": make_feed_readings([0, 1, 2, 30, 31, 32], [0, 0, 0, 6, 3, 3])},
        [
            (1, "NO", 0, 1, 3, 4, 1),
            (1, "NO", 1, 1, 2, 3, 0),
            (1, "NO", 2, 1, 1, 3, None),
        ],
    ),
    # Runs 10 and 11 tie, as do each run's two cycles. Run 1 ranks outside the top 10.
    "top_emitters": (
        {
            "readings": [
                row
                for i in range(1, 12)
                for row in make_cycle_readings(i, no_ppm=[min(i, 10)] * 2)
            ]
        },
        [
            ("NO", rank, i, 2, 1, timestamp_at(30), min(i, 10))
            for rank, i in enumerate([10, 11, 9, 8, 7, 6, 5, 4, 3, 2], 1)
        ],
    ),
    "treatment_effects": (
        {
            "readings": make_feed_readings([0, 30, 60], [0, 1, 5])
            + make_feed_readings([0, 30, 60], [0, 2, 4], 2),
            "runs": runs(1, 2, samples_per_cycle=3),
            "chambers": [
                {"experiment_id": 1, "sample_no": 2, "treatment": " Control"},
                {"experiment_id": 1, "sample_no": 3, "treatment": "UREA"},
            ],
        },
        [("NO", "urea", 2, 3, 1)],
    ),
    "flux_response_model": (
        {
            "readings": [
                r
                for i in range(10)
                for r in make_cycle_readings(i, no_ppm=[exp(1 + i / 10 - i % 3)])
            ],
            "runs": [row for i in range(10) for row in runs(i, experiment_id=i)],
            "chambers": [
                {
                    "experiment_id": i,
                    "sample_no": 2,
                    "soil_temp_c": i,
                    "moisture_pct": i % 3,
                }
                for i in range(10)
            ],
        },
        [("NO", 10, 1, 0.1, -1, e, 0)],
    ),
    # Buckets are one minute wide, and the last timestamp falls in bucket 99.
    "downsample_chart_points": (
        {
            "readings": make_feed_readings(
                [0, 200, 200.2, 200.4, 200.6, 201, 300], [0, 5, 1, 9, 9, 4, 3]
            ),
            "runs": runs(1, minutes_per_sample=200),
        },
        [
            (1, 2, "NO", 0, 2, 1, timestamp_at(200.2), 1),
            (1, 2, "NO", 0, 3, 1, timestamp_at(200.4), 9),
            (1, 2, "NO", 1, 5, 1, timestamp_at(201), 4),
            (1, 2, "NO", 99, 6, 1, timestamp_at(300), 3),
        ],
    ),
    "ambiguous_date_logs": (
        {
            "log_lines": make_log_rows(1, "4/3/2025 23:58", "4/3/2025 23:59")
            + make_log_rows(2, "4/4/2025 9:00", "4/4/2025 9:01")
            + make_log_rows(3, "4/3/2025 23:58", "4/3/2025 23:59", "4/4/2025 0:00")
        },
        [(1, 2, datetime(2025, 3, 4, 23, 58), datetime(2025, 4, 3, 23, 58))],
    ),
    "dropped_columns": (
        {
            "log_lines": make_log_rows(
                1, "1/1/2025 0:00", names="NO Conc, noconc ,Lamp,Lamp"
            )
        },
        [("Lamp", 1, None), ("noconc", 1, "NO Conc")],
    ),
    "profile_gas_cells": (
        {
            "log_lines": make_log_rows(
                1, *(f"1/1/2025 0:00,{c}" for c in "1.5| -2 ||nan|x|e|x|e".split("|"))
            )
        },
        [(1, 1, "NO", 1, 2, 1, 4, -2, 1.5, "e")],
    ),
    # A delay of exactly one hour does not count as a late arrival.
    "feed_health": (
        {
            "readings": [
                *[make_reading(1, 0, 0)] * 2,
                make_reading(1, 1, None),
                make_reading(1, 4, 5, received_at=timestamp_at(65)),
                make_reading(1, 5, 5, received_at=timestamp_at(66)),
                make_reading(1, 6, 4),
            ]
        },
        [(1, 5, 1, 2, 1, 1, 1, 1)],
    ),
    "missing_blanks": (
        {"readings": make_feed_readings([0, 30, 31, 90], [None, 1, None, 2])},
        [
            (1, 1, "NO", "multiplexed", "blank_all_null", 1, 1),
            (1, 2, "NO", "multiplexed", "no_blank_rows", 1, 1),
        ],
    ),
    # The tolerance for these readings is 2.001 ppm.
    "noy_closure": (
        {
            "readings": [
                make_reading(
                    1, seq, None, noy_ppm=100, no_ppm=50, noy_no_ppm=noy_minus_no
                )
                for seq, noy_minus_no in enumerate([48, 47.998, None])
            ]
        },
        [(1, 2, 1, 1, 2.001, 2.002)],
    ),
    # Runs 1 and 2 share only an endpoint, so they do not overlap.
    "overlapping_runs": (
        {
            "readings": make_feed_readings([0, 10])
            + make_feed_readings([10, 20], run_id=2)
            + make_feed_readings([9, 11], run_id=3),
            "runs": runs(1, 2, 3, analyser_id=7),
        },
        [
            (7, 1, 3, timestamp_at(9), timestamp_at(10)),
            (7, 2, 3, timestamp_at(10), timestamp_at(11)),
        ],
    ),
    "schedule_coverage": (
        {
            "readings": make_feed_readings([0, 1, 30, 60, 120]),
            "runs": runs(1, total_cycles=2, discard_minutes=1),
        },
        [
            (1, 1, 1, 2, 1, 0, "measured"),
            (1, 1, 2, 1, 0, 0, "all_settling"),
            (1, 2, 1, 2, 1, 1, "measured"),
            (1, 2, 2, 0, 0, 0, "missing"),
        ],
    ),
    "spike_readings": (
        {
            "readings": make_feed_readings(range(5), [1, 2, 3, 4, 20])
            + make_feed_readings(range(4), [1, 2, 3, 90], 2)
        },
        [(1, 4, 1, 1, "NO", 20, 3, 17 / 1.4826)],
    ),
    "stuck_channels": (
        {"readings": make_feed_readings(range(8), [1, 1, 1, 2, 2, None, 2, 2])},
        [(1, "NO", 3, 7, 4, 2)],
    ),
}

COMMON_TABLES = {
    "runs": runs(*range(1, 12)),
    "gas_masses": [{"gas": gas, "atom": "N", "molar_mass": 1} for gas in GASES],
    "gas_headers": [{"header_text": "NO Conc", "gas": "NO"}],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently, since planning dominates their runtime on small inputs."""

    def run_query(name, folder):
        for table_name, rows in (COMMON_TABLES | CASES[name][0]).items():
            pq.write_table(
                create_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
            )
        return QUERIES[name](spark, str(folder)).collect()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    def normalize_rows(rows):
        return sorted(
            [round(x, 6) if isinstance(x, float) else x for x in row] for row in rows
        )

    assert normalize_rows(results[name].result()) == normalize_rows(CASES[name][1])
