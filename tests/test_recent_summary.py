import pytest

from closingbell.marts.prices import newest_bars
from closingbell.marts.stocks import current_stocks
from closingbell.marts.summary import market_summary
from closingbell.serving import reads
from closingbell.serving.recent import compute_recent_summary
from closingbell.sources.tables import RAW_LISTINGS, RAW_PRICES
from tests.support import at, make_table_df, listing, price, rows


@pytest.mark.parametrize(
    ("market_type", "limit"),
    [("", 1), (None, 10), ("", 100), ("KOSDAQ", 3), ("unpriced", 2), ("unknown", 5)],
)
def test_recent_summary_lookback_matches_full_summary(spark, market_type, limit):
    # The latest dates contain only a stock with no listing, and the KOSDAQ bars end much earlier.
    days_by_code = {"A": range(1, 41), "B": range(1, 6), "unlisted": range(30, 60)}
    prices = make_table_df(
        spark,
        RAW_PRICES,
        [
            price(code, n, 1, volume=n)
            for code, days in days_by_code.items()
            for n in days
        ],
    )
    listings = [
        listing("A"),
        listing("B", market_type="KOSDAQ"),
        listing("C", market_type="unpriced"),
    ]
    stocks = current_stocks(make_table_df(spark, RAW_LISTINGS, listings))
    expected = reads.recent_market_summary(
        market_summary(newest_bars(prices), stocks, at(1)), market_type, limit
    )
    assert rows(
        compute_recent_summary(prices, stocks, market_type, limit, at(1))
    ) == rows(expected)


def test_rejects_out_of_range_limit(spark):
    with pytest.raises(ValueError, match="limit"):
        compute_recent_summary(
            RAW_PRICES.empty(spark),
            current_stocks(RAW_LISTINGS.empty(spark)),
            "",
            101,
            at(1),
        )
