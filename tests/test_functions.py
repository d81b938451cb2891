"""Test column functions on synthetic values, including deliberately malformed input."""

import csv
import math
import random
import sys
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from soilbreath.functions import numbers, text, times
from soilbreath.gases import MOLAR_VOLUME


def apply(spark, expression, values, data_type="STRING"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_molar_volume_matches_ideal_gas_law():
    assert MOLAR_VOLUME == pytest.approx(0.082057366080960 * 298.15, rel=1e-15)


def test_whitespace_matches_unicode_definition():
    whitespace = {chr(c) for c in range(sys.maxunicode) if chr(c).isspace()}
    assert set(text.WHITE_SPACE) == whitespace - set("\x1c\x1d\x1e\x1f")


def test_parse_number_accepts_only_valid_formats(spark):
    cases = {
        "\t1.5\t": 1.5,
        "\xa0 -2 ": -2.0,
        "+.5E-1": 0.05,
        "7.": 7.0,
        "1e999": math.inf,
        "-INF": -math.inf,
        "+Infinity": math.inf,
    }
    invalid = [
        None,
        "",
        " ",
        "n/a",
        "1d",
        "1.5f",
        "0x1F",
        "0x1p3",
        "1_000",
        "1 2",
        ".",
        "1e",
        "e5",
    ]
    invalid += [
        "--1",
        "1.2.3",
        "\x011",
        "1\x01",
        "−1",
        "٣",
        "1,5",
        "infinite",
        "+-nan",
        "1 ppm",
    ]
    parse_expr = text.parse_number(F.col("x"))
    assert apply(spark, parse_expr, [*cases, *invalid]) == [
        *cases.values(),
        *[None] * len(invalid),
    ]
    assert all(
        map(math.isnan, apply(spark, parse_expr, ["NaN", " nan ", "-NAN", "+nan"]))
    )


def test_parse_integer_accepts_only_digits_with_optional_sign(spark):
    values = ["7", "+7", "-07", " 7", "7.0", "", "9" * 30]
    assert apply(spark, text.parse_integer(F.col("x")), values) == [
        7,
        7,
        -7,
        *[None] * 4,
    ]


@pytest.mark.parametrize("separator", [",", "\t", "|"])
def test_field_splitting_matches_csv_reader(spark, separator):
    rng = random.Random(1)
    fields = [
        "",
        "a",
        " b ",
        f'"c{separator}d"',
        '"""e"" f"',
        '""',
        'g"h',
        "µ\x85",
        '"i"""',
    ]
    lines = [
        separator.join(rng.choices(fields, k=rng.randint(2, 6))) for _ in range(300)
    ]
    lines.append(separator.join(['"' + f'x{separator}""' * 20_000 + '"', "end"]))
    expected = list(csv.reader(lines, delimiter=separator))
    line_col, sep_col = F.col("x"), F.lit(separator)
    assert apply(spark, text.split_fields(line_col, sep_col), lines) == expected
    assert apply(spark, text.first_field(line_col, sep_col), lines) == [
        row[0] for row in expected
    ]


def test_timestamps_parse_only_with_matching_formats(spark):
    cases = {
        "3/4/2025 9:05": {1: datetime(2025, 4, 3, 9, 5), 2: datetime(2025, 3, 4, 9, 5)},
        "29/02/2024 00:00": {1: datetime(2024, 2, 29)},
        "3/30/2025 1:30": {2: datetime(2025, 3, 30, 1, 30)},
        "2025-3-30 01:30:59": {3: datetime(2025, 3, 30, 1, 30, 59)},
        "2025/03/04 23:05:00": {4: datetime(2025, 3, 4, 23, 5)},
        "3/4/2025 12:05:00 AM": {5: datetime(2025, 3, 4, 0, 5)},
        "3/4/2025 12:05:00 pm": {5: datetime(2025, 3, 4, 12, 5)},
        "12/12/2025 01:12:12 Pm": {5: datetime(2025, 12, 12, 13, 12, 12)},
    }
    invalid = [
        "29/02/2025 00:00",
        "0/1/2025 1:00",
        "32/1/2025 1:00",
        "1/2/25 1:00",
        "1/2/2025 1:0",
    ]
    invalid += [
        "1/2/2025 24:00",
        " 1/2/2025 1:00",
        "1/2/2025  1:00",
        "1/2/2025 1:00\x85",
    ]
    invalid += [
        "1/2/2025 11:00AM",
        "1/2/2025 0:00:00 AM",
        "1/2/2025 13:00:00 PM",
        "2025",
        "",
    ]
    invalid += [
        "2025-01-02T03:04:05",
        "2025-01-02 03:04:60",
        "2025/01-02 03:04:05",
        "2025-01-02",
    ]
    cases |= {value: {} for value in invalid}
    parsed = apply(
        spark, F.array(*[fmt.parse("x") for fmt in times.TIME_FORMATS]), cases
    )
    actual = [
        {format_no: ts for format_no, ts in enumerate(row, 1) if ts} for row in parsed
    ]
    assert dict(zip(cases, actual)) == cases


def test_time_arithmetic_ignores_daylight_saving(spark):
    start = F.expr("TIMESTAMP_NTZ '2025-03-30 00:30:50'")
    end = F.col("x")
    results_expr = F.struct(
        times.whole_minutes_between(start, end),
        times.whole_minutes_between(end, start),
        times.seconds_between(start, end),
        times.period_start(times.period_number(end, 10), 10),
        times.format_iso_timestamp(end),
        times.format_iso_timestamp(start),
        times.year_month(end),
    )
    [result] = apply(
        spark,
        results_expr,
        [datetime(2025, 3, 30, 1, 37, 10, 500_000)],
        "TIMESTAMP_NTZ",
    )
    assert tuple(result) == (
        66,
        -66,
        3980.5,
        datetime(2025, 3, 30, 1, 30),
        "2025-03-30T01:37:10.500000",
        "2025-03-30T00:30:50.000000",
        "2025-03",
    )


def test_floor_quotient_is_exact(spark):
    values = [-7, -6, -1, 0, 5, 6, 2**62 + 1]
    quotients = apply(spark, numbers.floor_quotient(F.col("x"), 3), values, "BIGINT")
    assert quotients == [value // 3 for value in values]


def test_constant_column_has_exact_mean_and_zero_stddev(spark):
    df = spark.range(1000, numPartitions=7).withColumn("x", F.lit(0.1))
    assert tuple(df.agg(numbers.stable_avg("x"), numbers.steady_std("x")).first()) == (
        0.1,
        0,
    )
