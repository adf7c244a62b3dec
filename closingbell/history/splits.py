"""Detect stock splits in unadjusted prices and back-adjust the earlier bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    desc,
    get,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    log,
    product,
    rint,
    row_number,
    signum,
    sqrt,
    struct,
    when,
)

from closingbell.functions.numbers import median_of_three, parse_whole
from closingbell.history.listings import get_latest_daily_listings
from closingbell.marts.prices import (
    DAILY_PRICE_LIMIT,
    price_level,
    stock_date_window,
    cleaned_price,
    is_within_daily_limit,
)
from closingbell.operators.skew import lookup_join
from closingbell.runtime import checkpoint
from closingbell.sources.tables import BAR_KEY, OHLCV_COLUMNS, PRICE_COLUMNS

# A split ratio is either N-for-1, or a few new shares for up to four old shares.
_ROUNDING_STEPS = (10, 5, 1)
_MAX_NEW_SHARES = 7
# Tolerances for the overnight price move beyond the split, and for the share count beyond market cap and price rounding.
OVERNIGHT_TOLERANCE = 0.04
_SHARES_TOLERANCE = 0.01

# A high estimate of daily volatility, and how many standard deviations a price may drift during a gap in the bars.
_VOLATILITY = 0.03
_DRIFT_DEVIATIONS = 5


def detect_splits(bars: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """Return one row per split, on its ex-date, with the new shares per old share in `split_ratio`.

    Unlike a bad tick, a split is a persistent jump in all of a bar's prices. Its `evidence` is "listings" if the
    share count implied by market cap and price changed accordingly, in which case that change gives the ratio.
    Otherwise it is "prices": the jump must be too sudden for normal trading and close to a simple ratio, and the
    listings must not show an unchanged share count.
    """
    jumps = _find_persistent_jumps(bars)
    candidate_listings = lookup_join(
        raw_listings, jumps.select("stock_code"), ["stock_code"], "left_semi"
    )
    jump_listings = jumps.join(
        get_latest_daily_listings(candidate_listings).withColumnRenamed(
            "trade_date", "listed_on"
        ),
        "stock_code",
        "left",
    )
    jump_listings = jump_listings.withColumns(
        {
            "price": parse_whole(col("current_price")),
            "cap": parse_whole(col("market_cap")),
        }
    )
    price = col("price")
    listed_on = col("listed_on")
    trade_date = col("trade_date")
    shares = (col("cap") / price).alias("shares")
    rounding_error = (0.5 / col("cap") + 0.5 / price).alias("rounding")
    snapshot = when(
        (price > 0) & (col("cap") > 0), struct(listed_on, shares, rounding_error)
    )
    jumps = jump_listings.groupBy(*BAR_KEY, "overnight", "gap_days").agg(
        F.max(when(listed_on < trade_date, snapshot)).alias("before"),
        F.min(when(listed_on > trade_date, snapshot)).alias("after"),
    )

    overnight_ratio = col("overnight")
    share_count_ratio = col("after.shares") / col("before.shares")
    rounding_error = _SHARES_TOLERANCE + col("before.rounding") + col("after.rounding")
    ratio_from_prices = match_split_ratio(overnight_ratio, lit(OVERNIGHT_TOLERANCE))
    # Very small market caps have so much rounding error that prices give a more accurate ratio.
    ratio_from_shares = when(
        rounding_error <= OVERNIGHT_TOLERANCE,
        match_split_ratio(share_count_ratio, rounding_error, most_old_shares=4),
    )
    ratio_from_listings = coalesce(
        ratio_from_shares, ratio_from_prices, share_count_ratio
    )
    shares_unchanged = is_within_daily_limit(share_count_ratio, lit(1)).eqNullSafe(True)
    max_drift = _DRIFT_DEVIATIONS * _VOLATILITY * sqrt("gap_days")
    is_sudden = (F.abs(1 / overnight_ratio - 1) > float(DAILY_PRICE_LIMIT)) & (
        F.abs(log(overnight_ratio)) > max_drift
    )

    matches_listings = is_within_daily_limit(share_count_ratio, overnight_ratio)
    split_ratio = (
        when(shares_unchanged, None)
        .when(matches_listings, ratio_from_listings)
        .when(is_sudden, ratio_from_prices)
        .alias("split_ratio")
    )
    evidence = when(matches_listings, "listings").otherwise("prices").alias("evidence")
    return jumps.select(*BAR_KEY, split_ratio, evidence).filter(
        isnotnull("split_ratio")
    )


def match_split_ratio(
    observed_ratio: Column, tolerance: Column, most_old_shares: int = 2
) -> Column:
    """Return the roundest forward or reverse split ratio within a relative `tolerance` of `observed_ratio`, or null."""
    forward_ratio = greatest(observed_ratio, 1 / observed_ratio)
    integer_ratios = [rint(forward_ratio / step) * step for step in _ROUNDING_STEPS]
    fractional_ratios = [
        least(rint(forward_ratio * old_shares), lit(_MAX_NEW_SHARES)) / old_shares
        for old_shares in range(2, most_old_shares + 1)
    ]
    candidates = array(*integer_ratios, *fractional_ratios)
    matches = F.filter(
        candidates,
        lambda ratio: (ratio > 1) & (F.abs(ratio / forward_ratio - 1) <= tolerance),
    )
    return F.pow(get(matches, 0), signum(observed_ratio - 1))


def adjust_for_splits(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Back-adjust every bar to the current share basis.

    `split_factor` is the product of the stock's later split ratios: prices are divided by it and
    volumes multiplied, so traded value is unchanged. `adj_change_rate` is the return of `adj_close`.
    """
    later_bars_window = (
        Window.partitionBy("stock_code")
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_factor = col("split_factor")
    previous_close = lag("adj_close").over(stock_date_window())
    return (
        lookup_join(bars, splits, BAR_KEY, "left")
        .select(*BAR_KEY, *OHLCV_COLUMNS, "split_ratio")
        .withColumn(
            "split_factor",
            coalesce(product("split_ratio").over(later_bars_window), lit(1.0)),
        )
        .withColumns(
            {f"adj_{name}": col(name) / split_factor for name in PRICE_COLUMNS}
        )
        .withColumn("adj_volume", col("volume") * split_factor)
        .withColumn(
            "adj_change_rate",
            when(previous_close > 0, col("adj_close") / previous_close - 1),
        )
    )


def _find_persistent_jumps(bars: DataFrame) -> DataFrame:
    """Return the bars that start a persistent price level shift; `overnight` is the previous close divided by the open."""
    window = stock_date_window()
    level = col("level")

    def compute_median_level(*offsets: int) -> Column:
        """Return the median price level of three adjacent bars, or null if fewer than two exist."""
        levels = [lead(level, offset).over(window) for offset in offsets]
        return when(levels[1].isNotNull(), median_of_three(*levels))

    window_columns = {
        "bar": row_number().over(window),
        "overnight": lag(cleaned_price("close")).over(window) / cleaned_price("open"),
        "lasting": compute_median_level(-1, -2, -3) / compute_median_level(0, 1, 2),
        "gap_days": datediff("trade_date", lag("trade_date").over(window)),
    }
    bars_with_level = bars.select(
        *BAR_KEY, *PRICE_COLUMNS, price_level().alias("level")
    ).filter(level.isNotNull())
    jumps = checkpoint(
        bars_with_level.withColumns(window_columns).filter(
            ~is_within_daily_limit(col("lasting"), lit(1))
        )
    )

    overnight_ratio = col("overnight")
    jumps = jumps.filter(
        ~is_within_daily_limit(overnight_ratio, lit(1))
        & is_within_daily_limit(col("lasting"), overnight_ratio)
    )
    # A single outlier bar at the pre-split level causes the same split to be detected again two bars later.
    is_duplicate = (col("bar") - lag("bar").over(window) <= 2) & is_within_daily_limit(
        lag(overnight_ratio).over(window), overnight_ratio
    )
    return (
        jumps.withColumn("echo", is_duplicate.eqNullSafe(True))
        .filter(~col("echo"))
        .select(*BAR_KEY, overnight_ratio, "gap_days")
    )
