from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from closingbell.analytics import backtests, markets, queries, series, valuation
from closingbell.definitions import load_statement
from closingbell.history.queries import adjust_for_splits
from closingbell.sources.tables import (
    DIM_STOCK,
    FACT_DAILY_PRICE,
    PRICE_COLUMNS,
    RAW_LISTINGS,
    RAW_PRICES,
)
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    day,
    make_table_df,
    listing,
    price,
    rows,
)


def closes(spark, **closes_by_code):
    bars = [
        price(code, n, close)
        for code, history in closes_by_code.items()
        for n, close in enumerate(history, 1)
    ]
    return make_table_df(spark, RAW_PRICES, bars)


def returns(spark, **returns_by_code):
    """Build market returns from per-stock percentage returns, using each code's first letter as its market."""
    fact_records = [
        {
            "stock_code": code,
            "trade_date": day(n),
            "change_rate": Decimal(percent) / 100,
        }
        for code, history in returns_by_code.items()
        for n, percent in enumerate(history, 1)
    ]
    stocks = [{"stock_code": code, "market_type": code[0]} for code in returns_by_code]
    return markets.get_market_returns(
        make_table_df(spark, FACT_DAILY_PRICE, fact_records),
        make_table_df(spark, DIM_STOCK, stocks),
    )


def test_weekly_bars_span_monday_through_sunday(spark):
    weekly_df = series.resample_bars(
        closes(spark, A=[None, 10, 30, 5, 10, 10, 20, 25])
    ).where("period = 'week'")
    assert rows(weekly_df.drop("stock_code", "period")) == [
        (day(1), 10, 30, 5, 20, 6, 6, None),
        (day(8), 25, 25, 25, 25, 1, 1, Decimal("0.25")),
    ]


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    bars_df = closes(
        spark, A=[80, 100, 100, 50, 0, 99, 200, 100], B=[1, 2, 2], C=[10, 5]
    )
    assert rows(series.max_drawdown(bars_df)) == [
        ("A", 0.25, 0.5, day(2), day(4), day(7)),
        ("B", 1.0, 0.0, None, None, None),
        ("C", -0.5, 0.5, day(1), day(2), None),
    ]


def test_ema_and_rsi_match_pandas_on_long_history(spark):
    close_prices = pd.Series(np.random.default_rng(0).integers(900, 1100, 9000))
    result_pdf = (
        series.compute_ema_rsi(
            closes(spark, A=close_prices.tolist(), B=[5], C=[7, 7, 7])
        )
        .toPandas()
        .sort_values("trade_date")
    )
    stock_a_pdf = result_pdf[result_pdf.stock_code == "A"]
    gain, loss = (
        (sign * close_prices.diff())
        .clip(lower=0)
        .ewm(alpha=1 / 14, adjust=False)
        .mean()
        for sign in (1, -1)
    )
    np.testing.assert_allclose(
        stock_a_pdf.ema_12, close_prices.ewm(span=12, adjust=False).mean()
    )
    np.testing.assert_allclose(
        stock_a_pdf.ema_26, close_prices.ewm(span=26, adjust=False).mean()
    )
    np.testing.assert_allclose(stock_a_pdf.rsi_14, 100 * gain / (gain + loss))
    assert result_pdf[result_pdf.stock_code != "A"].rsi_14.isna().all()


def test_breadth_median_averages_middle_values_for_even_count(spark):
    breadth_df = markets.compute_market_breadth(
        returns(spark, a1=[1, -1], a2=[2, -1], a3=[0, -1], a4=[30, 31])
    )
    assert rows(breadth_df) == [
        (day(1), "a", 3, 0, 1, 0.015, 3),
        (day(2), "a", 0, 3, 0, -0.01, 0),
    ]


def test_beta_handles_zero_variance_stocks_and_markets(spark):
    alternating_returns = [1, -2] * 10
    beta_df = markets.compute_stock_beta(
        returns(
            spark,
            a1=alternating_returns,
            a2=[3] * 20,
            b1=alternating_returns,
            b2=[7 - n for n in alternating_returns],
            c1=alternating_returns[1:],
        )
    )
    assert rows(beta_df, "stock_code", "beta", "correlation") == [
        ("a1", pytest.approx(2), pytest.approx(1)),
        ("a2", 0.0, None),
        ("b1", None, None),
        ("b2", None, None),
    ]


@pytest.mark.parametrize("multiple", [1, 2, 5])
def test_capped_weights_match_iterative_redistribution(spark, tiny_tasks, multiple):
    market_caps = np.concatenate([2 ** np.arange(62, 2, -2), [2**62] * 2, [7] * 20])
    expected = market_caps / market_caps.sum(dtype=float)
    max_weight = multiple / len(market_caps)
    while (expected > max_weight * (1 + 1e-12)).any():
        uncapped = expected < max_weight
        expected = np.where(
            uncapped,
            market_caps
            / market_caps[uncapped].sum(dtype=float)
            * (1 - max_weight * (~uncapped).sum()),
            max_weight,
        )
    stocks = [
        {"stock_code": f"{n:02d}", "market_type": "M", "market_cap": cap}
        for n, cap in enumerate(market_caps.tolist())
    ]
    weights = rows(
        valuation.compute_capped_weights(
            make_table_df(spark, DIM_STOCK, stocks), multiple
        ),
        "stock_code",
        "weight",
    )
    np.testing.assert_allclose([weight for _, weight in weights], expected)


def test_approx_distinct_counts_are_within_five_percent(spark, large):
    sql = """
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT stock_code), count(DISTINCT (stock_code, trade_date))
        FROM (SELECT *, strftime(trade_date, '%Y-%m') AS month FROM raw_prices)
        GROUP BY ROLLUP (month)
    """
    exact_counts = sorted(connect_duckdb(large).sql(sql).fetchall())
    expected = [
        (period, count, *(pytest.approx(n, rel=0.05) for n in distinct_counts))
        for period, count, *distinct_counts in exact_counts
    ]
    assert rows(queries.approx_stock_counts(spark, large)) == expected


def test_pairwise_correlations_cover_all_pairs_in_large_universe(spark):
    closes_by_code = {
        f"{n:04d}": [1000 + (n % 2 or -1) * (day_index % 3) for day_index in range(21)]
        for n in range(1001)
    }
    bars_df = closes(spark, **closes_by_code)
    counts = (
        markets.compute_pairwise_correlations(bars_df, bars_df)
        .selectExpr("count(*)", "count_if(correlation < -0.99)")
        .first()
    )
    assert tuple(counts) == (1001 * 1000 // 2, 501 * 500)


def test_backtest_holds_previous_month_selection_and_compounds_returns(spark):
    low_pbr_bars = [
        price("A", 30, 100),
        price("A", 31, 0),
        price("A", 60, 150),
        price("A", 61, 300),
    ]
    bars_df = make_table_df(
        spark,
        RAW_PRICES,
        [
            *low_pbr_bars,
            price("B", 31, 10),
            price("B", 61, 99),
            price("unlisted", 31, 1),
        ],
    )
    listings_df = make_table_df(
        spark,
        RAW_LISTINGS,
        [listing("A", pbr="0.5"), listing("B", pbr="2"), listing("B", 31, pbr="0.1")],
    )
    adjusted_df = bars_df.withColumnsRenamed(
        {name: f"adj_{name}" for name in PRICE_COLUMNS}
    )
    assert rows(
        backtests.run_value_backtest(adjusted_df, listings_df, day(61)).drop(
            "market_type"
        )
    ) == [
        (day(32), 1, 1, 0, 1.5, 1.5),
        (day(32), 3, 1, 1, 1.0, 1.0),
        (day(61), 1, 1, 0, 2.0, 3.0),
    ]


def test_backtest_matches_sql_on_adjusted_bars(spark, medium):
    connection = connect_duckdb(medium)
    connection.register("adjusted_bars", adjust_for_splits(spark, medium).toArrow())
    assert (
        assert_matches_sql(
            queries.value_backtest(spark, medium),
            connection,
            load_statement("quintile_growth"),
        )
        >= 80
    )
