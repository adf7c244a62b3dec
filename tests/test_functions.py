import datetime as dt
import math
import random
import re
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit

from closingbell.functions import numbers, text, times
from closingbell.runtime import create_local_dataframe


def eval_column_function(spark, function, values, ddl):
    """Evaluate a column function on each value, or each tuple of values."""
    input_df = create_local_dataframe(
        spark,
        [value if isinstance(value, tuple) else (value,) for value in values],
        ddl,
    )
    return [
        result
        for (result,) in input_df.select(
            function(*map(col, input_df.columns))
        ).collect()
    ]


def round_half_away_from_zero(
    value: Fraction, scale: int, precision: int
) -> Decimal | None:
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return (
        Decimal(unscaled if value > 0 else -unscaled).scaleb(-scale)
        if unscaled < 10**precision
        else None
    )


def test_parse_ratio_handles_scraped_values(spark):
    cases = {
        "1,2,3": "123",
        "3N/A": "3",
        "10.005": "10.01",
        "-10.005": "-10.01",
        " \t12.50\n": "12.5",
        "+5.2": "5.2",
        ".5": "0.5",
        "7.": "7",
        "1e2": "100",
        "0e50": "0",
        "1e-999999999": "0",
        "99999999.994": "99999999.99",
    }
    invalid = [
        None,
        "",
        "N/A",
        "N,/A",
        "n/a",
        "nan",
        "inf",
        "12.3%",
        "1d",
        "１２.５",
        "−3",
        "1.2.3",
        "-",
        ".",
        "\xa01",
    ]
    out_of_range = ["99999999.995", "123,456,789.00", "1e2147483647", "1e99999999999"]
    results = eval_column_function(
        spark, numbers.parse_ratio, [*cases, *invalid, *out_of_range], "cell string"
    )
    assert results == [
        *map(Decimal, cases.values()),
        *[None] * len(invalid + out_of_range),
    ]


def test_parse_whole_handles_scraped_values(spark):
    cases = {
        "500,000": 500_000,
        "10.5": 11,
        "-10.5": -11,
        "1e3": 1000,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    assert eval_column_function(
        spark, numbers.parse_whole, cases, "cell string"
    ) == list(cases.values())


def test_filter_excludes_amount_that_overflows_bigint(spark):
    cells_df = spark.range(2).select(
        concat(lit("922337203685477580"), (col("id") + 7).cast("string")).alias("cell")
    )
    assert cells_df.filter(numbers.parse_whole(col("cell")) > 0).collect() == [
        (str(2**63 - 1),)
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    cells=st.lists(st.text("0123456789..,e-+ ", max_size=6), min_size=50, max_size=80)
)
def test_parse_ratio_matches_exact_arithmetic(spark, cells):
    def parse_reference(cell):
        cleaned = cell.replace(",", "").strip()
        numeric_match = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", cleaned)
        return (
            round_half_away_from_zero(Fraction(Decimal(cleaned)), 2, 10)
            if numeric_match
            else None
        )

    assert eval_column_function(spark, numbers.parse_ratio, cells, "cell string") == [
        parse_reference(cell) for cell in cells
    ]


def test_change_rate_is_exact_across_magnitudes(spark):
    rng = random.Random(1)
    edge_cases = [
        None,
        -(2**63),
        -1,
        0,
        1,
        19_999,
        20_000,
        20_003,
        10**6,
        10**6 + 1,
        10**14,
        10**14 + 1,
        2**63 - 1,
    ]
    pairs = [(close, previous) for close in edge_cases for previous in edge_cases]
    for _ in range(500):
        multiplier = rng.randrange(1, 10 ** rng.randrange(1, 15))
        pairs.append(
            (
                multiplier * rng.randrange(1, 40_000, 2) + rng.choice([-1, 0, 1]),
                multiplier * 20_000,
            )
        )
    expected = [
        (
            round_half_away_from_zero(Fraction(close - previous, previous), 4, 10)
            if close is not None and (previous or 0) > 0
            else None
        )
        for close, previous in pairs
    ]
    assert (
        eval_column_function(
            spark, numbers.change_rate, pairs, "close bigint, previous bigint"
        )
        == expected
    )


def test_mean_ratio_avoids_double_rounding(spark):
    sums_and_counts = [(5000, 10_001), (2001, 2), (-2001, 2), (None, 0)]
    expected = [Decimal("0.00"), Decimal("10.01"), Decimal("-10.01"), None]
    assert (
        eval_column_function(
            spark,
            numbers.mean_ratio,
            sums_and_counts,
            "hundredths bigint, count bigint",
        )
        == expected
    )


@pytest.mark.parametrize("places", [1, 4])
def test_format_fixed_matches_python_formatting(spark, places):
    values = [
        numerator / denominator
        for denominator in (4, 20, 32, 160, 777)
        for numerator in range(denominator + 1)
    ] + [-0.04, 12_345.25]
    formatted = eval_column_function(
        spark, lambda value: numbers.format_fixed(value, places), values, "value double"
    )
    assert formatted == [f"{value:.{places}f}" for value in values]


def test_fits_whole_uses_exact_int64_bounds(spark):
    cases = {
        2.0**63: False,
        math.nextafter(2.0**63, 0): True,
        -(2.0**63): True,
        -1e19: False,
        math.inf: False,
    }
    assert eval_column_function(
        spark, numbers.fits_whole, cases, "value double"
    ) == list(cases.values())


def test_trade_date_is_parsed_without_timezone_conversion(spark):
    valid = [
        "2026-03-23",
        "2026-03-23T00:00:00+09:00",
        "2026-03-23T23:59:00Z",
        "2026-03-23 15:30:00",
    ]
    invalid = [
        None,
        "",
        "NaT",
        "23/03/2026",
        "2026-02-30",
        "2026-3-23",
        " 2026-03-23",
        "0000-01-01",
    ]
    dates = eval_column_function(
        spark, times.written_date, valid + invalid, "ts string"
    )
    assert dates == [dt.date(2026, 3, 23)] * len(valid) + [None] * len(invalid)


def test_age_hours_is_fractional_and_ignores_daylight_saving(spark):
    as_of = dt.datetime(2025, 3, 10, 12)
    timestamps = [
        dt.datetime(2025, 3, 8, 11, 30),
        dt.datetime(2025, 3, 9, 2, 30),
        dt.datetime(2025, 3, 10, 13),
        None,
    ]
    ages = eval_column_function(
        spark, lambda ts: times.age_hours(ts, as_of), timestamps, "moment timestamp_ntz"
    )
    assert ages == [48.5, 33.5, -1.0, None]


def test_converts_between_stock_codes_and_tickers(spark):
    stocks = [
        ("005930", "KOSPI"),
        ("247540", "KOSDAQ"),
        ("000000", None),
        ("000001", "kospi"),
    ]
    tickers = eval_column_function(
        spark, text.ticker_of, stocks, "code string, market string"
    )
    assert tickers == ["005930.KS", "247540.KQ", "000000.KQ", "000001.KQ"]
    assert eval_column_function(
        spark, text.stock_code_of, ["005930.KS", "005930", "1.2.3"], "ticker string"
    ) == [
        "005930",
        "005930",
        "1",
    ]


def test_parses_last_query_parameter_as_int(spark):
    cases = {
        "/list?market=0&page=42": 42,
        "?page=-1": -1,
        "?page=end": None,
        "?page=2147483648": None,
        "7": None,
    }
    assert eval_column_function(
        spark, text.last_argument, cases, "href string"
    ) == list(cases.values())


def test_strips_only_leading_and_trailing_whitespace(spark):
    assert eval_column_function(
        spark, text.strip_space, ["\n\t\xa0 a \xa0b　\r", " "], "text string"
    ) == ["a \xa0b", ""]
