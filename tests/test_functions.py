"""Tests for parsing, timestamp arithmetic, rounding and hash-based random values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import avg, col, collect_set, corr, lit

from quaywatch import schemas
from quaywatch.functions import clock
from quaywatch.functions.hashing import uniform_fraction, uniform_integer, surrogate_key
from quaywatch.functions.numeric import mean_money, rounded_ratio
from quaywatch.functions.parsing import parse
from quaywatch.functions.text import ascii_lower
from tests.awkward import BAD_DATES, BAD_TIMES, INFINITY, NAN
from tests.builders import create_df
from tests.comparing import assert_rows_equal

# This local time does not exist in New York because of the daylight saving transition.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            schemas.DATE,
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min},
            BAD_DATES,
        ),
        (
            schemas.TIMESTAMP,
            {
                "2024-03-10T02:30:00": DST_GAP_TIMESTAMP,
                "2024-03-10T02:30:00.05": DST_GAP_TIMESTAMP.replace(microsecond=50_000),
            },
            BAD_TIMES,
        ),
        (
            schemas.INT,
            {"+7": 7, "-2147483648": -(2**31), "07": 7},
            ["2147483648", "3.7", " 7", ""],
        ),
        (
            schemas.DOUBLE,
            {"-0.5": -0.5, "12": 12.0},
            ["1e3", "NaN", "1,204.50", "1d", ".", ""],
        ),
    ],
)
def test_parse_accepts_only_expected_formats(spark, kind, readable, unreadable):
    expected = readable | dict.fromkeys(unreadable)
    df = create_df(spark, "text string", [(text,) for text in expected])
    assert dict(df.select("text", parse(col("text"), kind)).collect()) == expected


@pytest.mark.parametrize(
    ("start", "end", "crossed", "elapsed"),
    [
        ("2024-01-01T10:59", "2024-01-01T11:02", 1, 0.05),
        ("2024-01-01T11:00", "2024-01-01T11:45", 0, 0.75),
        ("2024-01-01T10:00", "2024-01-01T08:30", -2, -1.5),
        ("2024-03-10T01:30", "2024-03-10T03:30", 2, 2.0),
        ("1969-12-31T23:30", "1970-01-01T00:00", 1, 0.5),
    ],
)
def test_hour_differences_use_wall_clock_time(spark, start, end, crossed, elapsed):
    timestamps = [
        clock.timestamp_ntz_literal(datetime.fromisoformat(text))
        for text in (start, end)
    ]
    hours_df = spark.range(1).select(
        clock.count_hour_boundaries(*timestamps), clock.hours_elapsed(*timestamps)
    )
    assert_rows_equal(hours_df, [(crossed, elapsed)])


def test_hour_start_ignores_session_time_zone_dst_gap(spark):
    truncated_df = spark.range(1).select(
        clock.hour_start(clock.timestamp_ntz_literal(DST_GAP_TIMESTAMP))
    )
    assert_rows_equal(truncated_df, [(DST_GAP_TIMESTAMP.replace(minute=0),)])


def test_ratios_round_half_away_from_zero(spark):
    cases = [
        (1, 4, 0.3),
        (-1, 4, -0.3),
        (3, 20, 0.2),
        (-1, 100, 0.0),
        (2, 3, 0.7),
        (5, 0, None),
    ]
    df = create_df(spark, "n long, d long", [case[:2] for case in cases])
    assert_rows_equal(df.select("*", rounded_ratio(col("n"), col("d"))), cases)


@pytest.mark.parametrize(
    ("amounts", "mean"),
    [
        ([1.00, 1.01], 1.01),
        ([0.29, 0.58], 0.44),
        ([0.004, 0.004, 0.009], 0.01),
        ([1.0, NAN], NAN),
        ([1.0, INFINITY], INFINITY),
    ],
)
def test_mean_money_rounds_the_exact_mean(spark, amounts, mean):
    df = create_df(spark, "amount double", [(amount,) for amount in amounts])
    assert_rows_equal(df.agg(mean_money(col("amount"))), [(mean,)])


def test_surrogate_key_hashes_empty_string_and_preserves_null(spark):
    names_df = create_df(spark, "name string", [("",), (None,)])
    keys_df = names_df.select(surrogate_key("name"))
    assert_rows_equal(keys_df, [("d41d8cd98f00b204e9800998ecf8427e",), (None,)])


def test_ascii_lower_changes_only_ascii_letters(spark):
    lowercased_df = spark.range(1).select(ascii_lower(lit("ÉTAT_\N{KELVIN SIGN}")))
    assert_rows_equal(lowercased_df, [("État_\N{KELVIN SIGN}",)])


def test_random_values_are_uniform_and_independent_across_salts(spark):
    key = col("id")
    samples_df = spark.range(20_000).select(
        uniform_fraction(1, "a", key).alias("a"),
        uniform_fraction(1, "b", key).alias("b"),
        uniform_integer(1, "c", key, -2, 5).alias("c"),
    )
    mean, correlation, distinct_values = samples_df.agg(
        avg("a"), corr("a", "b"), collect_set("c")
    ).first()
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.03
    assert sorted(distinct_values) == list(range(-2, 6))
