"""Tests for dates, strict parsing, money and other column functions. Malformed input is synthetic."""

import math
import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from daybook.dates import DateRange
from daybook.functions import money, parsing
from daybook.functions.arrival import channel, seconds_between, time_bucket_start
from daybook.functions.columns import null_safe_isin
from daybook.functions.periods import explode_periods
from tests.helpers import april, row_multiset, make_df, values


def read(spark, parser, inputs):
    df = make_df(spark, "text string", [(text,) for text in inputs])
    return dict(df.select("text", parser("text")).collect())


def test_window_includes_run_date_and_lookback_days():
    assert DateRange.lookback(april(11)).days() == [april(9), april(10), april(11)]
    assert DateRange.lookback(april(11), 0).days() == [april(11)]


def test_rejects_negative_lookback():
    with pytest.raises(ValueError, match="after its end"):
        DateRange.lookback(april(11), -1)


def test_week_end_is_clamped_to_max_date():
    assert DateRange.week(date(9999, 12, 27)).last == date.max


def test_strict_date_parses_only_valid_iso_dates(spark):
    valid_dates = {
        "2026-04-10": april(10),
        "  2026-04-10 ": april(10),
        "2024-02-29": date(2024, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid_dates = [
        None,
        "",
        "2026-02-30",
        "2026-4-1",
        "10.04.2026",
        "0000-01-01",
        "2026-04-10\n",
    ]
    invalid_dates += ["2026-04-10 08:00:00", "+2026-04-10", "２０２６-04-10", "today"]
    expected = valid_dates | dict.fromkeys(invalid_dates)
    assert read(spark, parsing.strict_date, expected) == expected


def test_strict_timestamp_matches_python_on_fuzzed_input(spark):
    rng = random.Random(0)

    def fuzz_timestamp() -> str:
        text = "2026-03-08 02:30:59"
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice("0123456789 -:.+TZ\t")
                + text[pos + rng.randrange(3) :]
            )
        return text

    def parse_in_python(text: str) -> datetime | None:
        if not re.fullmatch(r" *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *", text):
            return None
        try:
            return datetime(*map(int, re.findall(r"\d+", text)))
        except ValueError:
            return None

    inputs = {fuzz_timestamp() for _ in range(5000)}
    assert read(spark, parsing.strict_timestamp, inputs) == {
        text: parse_in_python(text) for text in inputs
    }


def test_integers_must_be_plain_digits_within_64_bits(spark):
    expected = {" 007 ": 7, str(-(2**63)): -(2**63)}
    expected |= dict.fromkeys([str(2**63), "+1", "1.0", "1 2"])
    assert read(spark, parsing.strict_integer, expected) == expected


def test_numbers_must_be_finite_decimals(spark):
    expected = {"-1.50": -1.5, " 3 ": 3.0} | dict.fromkeys(
        ["1.", ".5", "1e3", "NaN", "9" * 400]
    )
    assert read(spark, parsing.strict_number, expected) == expected


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([0.1] * 10, 1.0),
        ([1.005], 1.01),
        ([-1.005], -1.01),
        ([0.004, 0.004], 0.01),
        ([1e13, 0.01, -1e13], 0.01),
        ([1e300, 5.0], 1e300),
        ([None, 2.0], 2.0),
        ([None], None),
    ],
)
def test_total_is_the_exact_sum_rounded_half_up(spark, amounts, expected):
    df = make_df(spark, "part int, amount double", enumerate(amounts))
    subtotals_df = df.groupBy("part").agg(money.subtotal().alias("subtotal"))
    assert df.agg(money.total()).first()[0] == expected
    assert (
        subtotals_df.agg(money.total_from_subtotals("subtotal")).first()[0] == expected
    )


def test_non_finite_amounts_become_null(spark):
    df = make_df(spark, "x double", [(math.nan,), (math.inf,), (-math.inf,), (-1.0,)])
    assert values(df.select(parsing.finite_or_null("x"))) == row_multiset(
        (None,), (None,), (None,), (-1.0,)
    )


def test_time_arithmetic_ignores_daylight_saving(spark):
    before_dst = datetime(2026, 3, 8, 1, 45)
    in_dst_gap = datetime(2026, 3, 8, 2, 45)
    df = make_df(spark, "a timestamp_ntz, b timestamp_ntz", [(before_dst, in_dst_gap)])
    actual_df = df.select(seconds_between("a", "b"), time_bucket_start("b", 30))
    assert values(actual_df) == row_multiset((3600, datetime(2026, 3, 8, 2, 30)))


def test_channel_is_source_file_prefix_before_first_hyphen(spark):
    df = make_df(
        spark, "source_file string", [("web-a-1.csv",), ("shop",), ("-x",), (None,)]
    )
    assert values(df.select(channel())) == row_multiset(
        ("web",), ("shop",), ("",), (None,)
    )


@pytest.mark.parametrize(
    "wanted", [set(), {None}, {date.min, april(1)}, {None, april(1)}]
)
def test_null_safe_isin_matches_null_and_dates_of_any_year(spark, wanted):
    df = make_df(spark, "day date", [(None,), (date.min,), (april(1),), (april(2),)])
    assert set(values(df.filter(null_safe_isin("day", wanted)), "day")) == wanted


def test_explode_periods_starts_weeks_on_monday(spark):
    df = make_df(spark, "day date", [(april(12),)])
    periods_df = df.select(explode_periods(col("day"), ["day", "week", "month", "all"]))
    expected = {"day": april(12), "week": april(6), "month": april(1), "all": None}
    assert dict(periods_df.collect()) == expected
