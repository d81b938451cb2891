"""Log parsing tests using manually verified cases and deliberately malformed synthetic logs."""

from datetime import datetime

import pytest

from soilbreath.gases import GAS_HEADERS, MOLAR_VOLUME
from soilbreath.plans import LogPlan
from soilbreath.plans.tables import UnreadableTableError, standardize_table
from soilbreath.quality.recovery import recover_rejected_logs
from tests.comparing import assert_same_rows, run_sql_definition
from tests.made_up import lines, make_log_lines, run, table

WIDE_HEADER = "Time,NO Conc" + "," * 60
TAB_DELIMITED_LOG = make_log_lines(separator="\t")


def make_log_with_times(*times: str) -> list[str]:
    return [WIDE_HEADER, *(f"{time},1" for time in times)]


# Case name -> (log lines, expected separator, header row, time format, error).
CASES = {
    "no delimiters": (["x" * 50], None, None, None, "no_separator"),
    "fifty commas": (["," * 25, "," * 25], None, None, None, "no_separator"),
    "commas come first": (["," * 51 + "\t" * 200], ",", None, None, "no_header"),
    "tabs win by one": ([",\t" * 50, "\t,"], "\t", None, None, "no_header"),
    "one mark a line": (["\t", ","] * 50 + [",", "\t"], ",", None, None, "no_header"),
    "preamble": (["Export", "", *make_log_lines(separator="\t")], "\t", 2, 3, None),
    "timed header": (
        ["1/1/2025 0:00," + TAB_DELIMITED_LOG[0], *TAB_DELIMITED_LOG[1:]],
        "\t",
        0,
        3,
        None,
    ),
    "starts with data": (make_log_lines()[1:], ",", None, None, "no_header"),
    "unknown time style": (
        make_log_with_times("1/2/2025 11:00AM"),
        ",",
        None,
        None,
        "no_header",
    ),
    "ambiguous date": (
        make_log_with_times("4/3/2025 23:58", "4/3/2025 23:59"),
        ",",
        0,
        1,
        None,
    ),
    "midnight": (
        make_log_with_times("4/3/2025 23:58", "4/3/2025 23:59", "4/4/2025 0:00"),
        ",",
        0,
        2,
        None,
    ),
    "spread of 59": (
        make_log_with_times("1/1/2025 0:00", "1/1/2025 0:01", "1/1/2025 1:01"),
        ",",
        0,
        1,
        None,
    ),
    "spread of 60": (
        make_log_with_times("1/1/2025 0:00", "1/1/2025 0:01", "1/1/2025 1:02"),
        *(",", 0, None, "bad_time"),
    ),
    "daily": (
        make_log_with_times("1/1/2025 0:00", "2/1/2025 0:00", "3/1/2025 0:00"),
        ",",
        0,
        1,
        None,
    ),
    "one reading": (make_log_with_times("1/1/2025 0:00"), ",", 0, None, "bad_time"),
    "no two in a row": (
        make_log_with_times("1/1/2025 0:00", "", "1/1/2025 0:02"),
        ",",
        0,
        None,
        "bad_time",
    ),
    "mixed styles": (
        make_log_with_times("1/1/2025 0:00", "2025-01-01 00:01:00"),
        ",",
        0,
        None,
        "bad_time",
    ),
    "twelve-hour clock": (
        make_log_with_times("1/1/2025 11:59:00 AM", "1/1/2025 12:00:00 PM"),
        ",",
        0,
        5,
        None,
    ),
    "no gas": (make_log_lines(["no conc", "Lamp"]), ",", 0, 3, "no_gas"),
    "unknown unit": (make_log_lines(["HNO3 (ppt)"]), ",", 0, 3, "unknown_unit"),
    "two columns": (
        make_log_lines(["NO2 (ppb)", "NO2 / ppm (cal)"]),
        ",",
        0,
        3,
        "duplicate_gas",
    ),
}


def build_log_plan(spark, logs, gas_headers=None, **options) -> LogPlan:
    rows = [
        line
        for run_id, texts in enumerate(logs)
        for line in lines(run_id, texts, step=5000)
    ]
    return LogPlan(table(spark, "log_lines", rows), gas_headers, **options)


@pytest.fixture(scope="module")
def findings(odd):
    plan = build_log_plan(
        odd.spark, [case[0] for case in CASES.values()], odd["gas_headers"]
    )
    profiles_df = plan.profiles.join(
        plan.layouts.select("run_id", "header_row"), "run_id"
    )
    result_df = profiles_df.orderBy("run_id").select(
        "separator", "header_row", "format_no", "error"
    )
    return dict(zip(CASES, map(tuple, result_df.collect())))


@pytest.mark.parametrize("case", CASES)
def test_detects_layout_time_format_and_error(findings, case):
    assert findings[case] == CASES[case][1:]


def test_explicit_time_format_resolves_ambiguous_dates(spark):
    plan = build_log_plan(
        spark, [CASES["ambiguous date"][0], make_log_lines()], time_formats=[2]
    )
    times = sorted(row.datetime for row in plan.timestamps.collect())
    assert times == [datetime(2025, 4, 3, 23, 58), datetime(2025, 4, 3, 23, 59)]


def test_known_headers_map_to_gas_in_moles_per_litre(spark):
    known_headers = [
        (header, gas) for gas, headers in GAS_HEADERS.items() for header in headers
    ]
    data = make_log_with_times("1/1/2025 0:00", "1/1/2025 0:01")[1:]
    plan = build_log_plan(
        spark,
        [[WIDE_HEADER.replace("NO Conc", f" {h} "), *data] for h, _ in known_headers],
    )
    rows = plan.standardized.filter("row_no = 2").orderBy("run_id").collect()
    assert len(rows) == 20
    for row, (header, gas) in zip(rows, known_headers):
        scale = 1e-9 if header in ("NO2 (ppb)", "HONO (ppb)") else 1e-6
        expected = (gas, datetime(2025, 1, 1, 0, 1), scale / MOLAR_VOLUME)
        assert (row.gas, row.datetime, row.concentration) == expected


def test_malformed_logs_are_recovered_exactly(odd):
    start = datetime(2025, 4, 3, 23, 30)
    header, *data = make_log_lines(start=start)

    def reformat_timestamps(time_format: str) -> list[str]:
        times = (
            datetime.fromisoformat(line[:19]).strftime(time_format) for line in data
        )
        return [header, *(time + line[19:] for time, line in zip(times, data))]

    def swap_columns(line: str) -> str:
        time, first, second = line.split(",")
        return ",".join([time, second, first])

    recoverable_logs = [
        [line.replace(",", ";").replace(".", ",") for line in [header, *data]],
        reformat_timestamps("%d.%m.%Y %H:%M:%S"),
        reformat_timestamps("%m-%d-%y %I:%M %p"),
        reformat_timestamps("%Y-%m-%dT%H:%M:%S.000Z"),
        reformat_timestamps("%d %B %Y %H:%M"),
        reformat_timestamps('"%b %d, %Y %H:%M"'),
        [header, *data[:20], *map(swap_columns, [header, *data[20:]])],
        [header.upper(), *data],
        [header + ",CO2 / ppm (cal),HNO3 (ppt)", *(line + ",1,2" for line in data)],
        data,
    ]
    unrecoverable_logs = [data, [line + ",5" for line in data], ["just", "words"]]
    plan = build_log_plan(
        odd.spark,
        [[header, *data], *recoverable_logs, *unrecoverable_logs],
        odd["gas_headers"],
    )
    runs_df = table(
        odd.spark, "runs", [run(i, analyser_id=int(i == 11)) for i in range(14)]
    )

    def get_sorted_readings(rows):
        return sorted((row.datetime, row.gas, row.concentration) for row in rows)

    expected = get_sorted_readings(plan.standardized.collect())
    recovered = recover_rejected_logs(plan, runs_df, odd["gas_headers"]).collect()
    assert len(expected) == 120
    header_sources = {row.run_id: row.header_source for row in recovered}
    assert header_sources == dict.fromkeys(range(1, 10), "own") | {10: "borrowed"}
    for run_id in header_sources:
        assert (
            get_sorted_readings(row for row in recovered if row.run_id == run_id)
            == expected
        ), run_id


def test_all_cells_are_read_as_text(odd):
    assert_same_rows(
        LogPlan(odd["log_lines"]).text_cells, run_sql_definition(odd, "text_cells")
    )


def create_vendor_df(
    spark,
    column_names,
    times=("4/3/2025 23:59", "4/4/2025 0:00", "4/4/2025 0:01", None),
):
    rows = [(1, 5000 * seq, time, " 2 ", 3.0, "on") for seq, time in enumerate(times)]
    return spark.createDataFrame(rows, ["run_id", "seq", "Date, time", *column_names])


def test_standardizes_vendor_columns(spark):
    result_df = standardize_table(
        create_vendor_df(spark, [" NO Conc", "NO2 (ppb)", "Lamp no. 1"])
    )
    rows = sorted(result_df.collect())
    assert len(rows) == 8
    assert rows[:2] == [
        (1, 0, datetime(2025, 4, 3, 23, 59), "NO", 2 * 1e-6 / MOLAR_VOLUME),
        (1, 0, datetime(2025, 4, 3, 23, 59), "NO2", 3 * 1e-9 / MOLAR_VOLUME),
    ]
    assert rows[-1].datetime is None


@pytest.mark.parametrize(
    "names, error",
    [
        (["a", "b", "c"], "no_gas"),
        (["NO2 (ppb)", "NO2 / ppm (cal)", "c"], "duplicate_gas"),
        (["NO Conc", "b", "c"], "bad_time"),
    ],
)
def test_unreadable_table_raises_with_reason(spark, names, error):
    with pytest.raises(UnreadableTableError, match=error):
        standardize_table(create_vendor_df(spark, names, times=["noon", "later"]))
