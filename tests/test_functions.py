"""Tests for column expressions, focused on edge-case inputs."""

import random
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit

from tests.support import INF, NAN, at, to_tuples
from tickstrata.functions import dates, numbers
from tickstrata.functions.statistics import pearson
from tickstrata.literals import create_local_dataframe
from tickstrata.sources.fallback_feed import symbol_of

# In the `strained` session's time zone, DST skips from 00:00 to 01:00 on this date.
DST_GAP_TIME = at("2019-03-10 00:30:09")


def assert_cases(spark, function, data_type, cases):
    df = create_local_dataframe(spark, [(value,) for value in cases], f"x {data_type}")
    results = [value for [value] in to_tuples(df.select(function("x")))]
    assert dict(zip(cases, results, strict=True)) == cases


def test_parse_decimal_accepts_only_finite_decimals(spark):
    valid = {
        "-0.21": -0.21,
        "1e3": 1000,
        " 2.5 ": 2.5,
        "+.5": 0.5,
        "3.": 3,
        "1.5E+02": 150,
    }
    invalid = [
        "",
        "1,5",
        "NaN",
        "Infinity",
        "1.5d",
        "0x1p3",
        "1e999",
        "1\n",
        "- 1",
        ".",
        None,
    ]
    assert_cases(spark, numbers.parse_decimal, "STRING", valid | dict.fromkeys(invalid))


def test_nan_and_infinity_are_neither_finite_nor_positive(spark):
    assert_cases(
        spark, numbers.finite, "DOUBLE", {NAN: None, INF: None, -INF: None, -1.0: -1.0}
    )
    assert_cases(
        spark,
        numbers.is_positive,
        "DOUBLE",
        {NAN: False, INF: False, 0.0: False, 1e-300: True},
    )


def test_relative_change_is_null_for_zero_base(spark):
    cases = {0.0: None, None: None, 2.0: 0.5}
    assert_cases(
        spark, lambda base: numbers.relative_change(lit(3.0), base), "DOUBLE", cases
    )


def test_direction_maps_zero_to_up_and_null_to_down(spark):
    assert_cases(
        spark, numbers.direction, "DOUBLE", {0.0: "up", -1e-9: "down", None: "down"}
    )


def test_number_formatting_matches_python(spark):
    rng = random.Random(0)
    values = [n / 1000 for n in range(-995, 1000, 10)] + [
        rng.uniform(-1, 1) for _ in range(200)
    ]
    cases = {value: f"{value:.2f}" for value in [*values, -0.001, 1.0]}
    assert_cases(spark, numbers.two_decimals, "DOUBLE", cases | {None: None})
    assert_cases(
        spark,
        numbers.with_thousands,
        "BIGINT",
        {0: "0", 1204: "1,204", 10**9: "1,000,000,000"},
    )


def test_parse_day_first_accepts_only_valid_dates(strained):
    valid = {"01/02/2019": at("2019-02-01"), "1/2/2019": at("2019-02-01")}
    valid |= {"29/02/2020": at("2020-02-29"), "10/03/2019": at("2019-03-10")}
    invalid = [
        "31/02/2019",
        "2019-02-01",
        "1/2/19",
        " 1/2/2019",
        "1/2/2019\n",
        "1/1/0000",
        "",
    ]
    assert_cases(
        strained, dates.parse_day_first, "STRING", valid | dict.fromkeys(invalid)
    )


def test_parse_wall_clock_drops_utc_offset_without_converting(strained):
    valid = {
        "2019-01-02 00:00:00-02:00": at("2019-01-02"),
        str(DST_GAP_TIME): DST_GAP_TIME,
    }
    invalid = [
        "2019-01-02" + suffix for suffix in ("", "T00:00:00", " 24:00:00", " 00:00:00Z")
    ]
    assert_cases(
        strained, dates.parse_wall_clock, "STRING", valid | dict.fromkeys(invalid)
    )


def test_epoch_seconds_are_parsed_as_utc(strained):
    cases = {
        1546434000: at("2019-01-02 13:00"),
        2**33: at("2242-03-16 12:56:32"),
        2**62: None,
    }
    assert_cases(strained, dates.from_epoch_seconds, "BIGINT", cases)


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (dates.hour_of, at("2019-03-10")),
        (dates.month_of, date(2019, 3, 1)),
        (lambda column: dates.truncate_date("week", column), date(2019, 3, 4)),
        (lambda column: dates.truncate_date("day", column), date(2019, 3, 10)),
        (dates.format_day_first, "10/03/2019"),
        (dates.format_utc_minute, "2019-03-10 00:30 UTC"),
        (dates.format_utc_second, "2019-03-10T00:30:09Z"),
    ],
)
def test_timestamp_in_dst_gap_is_not_shifted(strained, function, expected):
    assert_cases(
        strained, function, "TIMESTAMP_NTZ", {DST_GAP_TIME: expected, None: None}
    )


def test_timestamp_ntz_literal_converts_aware_datetime_to_utc(strained):
    local_time = datetime(2021, 1, 29, 19, 30, tzinfo=timezone(timedelta(hours=-3)))
    [[timestamp]] = to_tuples(
        strained.range(1).select(dates.timestamp_ntz_literal(local_time))
    )
    assert timestamp.replace(tzinfo=UTC) == local_time


def test_strips_single_exchange_suffix(spark):
    cases = {"A.SA.SA": "A.SA", "ITSA": "ITSA", "a.sa": "a.sa", "B.SA\n": "B.SA\n"}
    assert_cases(spark, symbol_of, "STRING", cases)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([], None),
        ([(1.0, 2.0)], None),
        ([(0.1, float(n)) for n in range(77)], None),
        ([(0.1, 1.0), (0.1, 2.0), (5.0, None)], None),
        ([(1.0, 6.0), (2.0, 4.0), (3.0, 2.0), (None, 9.0)], pytest.approx(-1)),
    ],
)
def test_pearson_requires_two_complete_pairs_and_nonzero_variance(
    spark, pairs, expected
):
    df = create_local_dataframe(spark, pairs, "x DOUBLE, y DOUBLE").repartition(7)
    assert df.agg(pearson("x", "y")).first()[0] == expected
