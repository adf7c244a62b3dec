"""Market-level return statistics.

Data can be heavily skewed toward one market, so a market's returns are never sorted in a single partition. They are
first reduced to the top N, summed, or counted by value: the daily price limit allows only 6,001 distinct returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    covar_pop,
    explode,
    isnotnull,
    lit,
    percentile,
    pmod,
    product,
    sequence,
    stddev_pop,
    trunc,
    try_divide,
    var_pop,
    when,
)

from closingbell.functions.numbers import TICKS_PER_UNIT, to_ticks
from closingbell.history.listings import with_point_in_time_valuation
from closingbell.marts.prices import (
    plausible_returns,
    build_price_fact,
    with_change_rate,
)
from closingbell.operators.skew import lookup_join
from closingbell.operators.versions import top_per_key
from closingbell.runtime import checkpoint, checkpoint_and_count
from closingbell.sources.tables import BAR_KEY

MIN_COMMON_DAYS = 20

_MARKET_DAY_KEY = ["trade_date", "market_type"]
_PERCENTILES = (1, 5, 50, 95, 99)
_STOCKS_PER_BLOCK = 500


def get_market_returns(fact: DataFrame, stocks: DataFrame) -> DataFrame:
    """Select the plausible returns of stocks with a known market, both as rates and as integer `ticks`."""
    listed = stocks.filter(isnotnull("market_type")).select(
        "stock_code", "stock_name", "market_type"
    )
    returns = plausible_returns(fact).select(
        *BAR_KEY, "change_rate", to_ticks(col("change_rate")).alias("ticks")
    )
    return returns.join(listed, "stock_code")


def get_top_movers(returns: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` gainers and losers per trade date and market."""
    ticks = col("ticks")
    movers = returns.filter(ticks != 0).withColumn(
        "side", when(ticks > 0, "gainer").otherwise("loser")
    )
    top_movers = top_per_key(
        movers,
        [*_MARKET_DAY_KEY, "side"],
        [F.abs(ticks).desc(), asc("stock_code")],
        top_n,
    )
    return top_movers.select(
        *_MARKET_DAY_KEY, "side", "place", "stock_code", "stock_name", "change_rate"
    )


def compute_market_breadth(returns: DataFrame) -> DataFrame:
    """Compute advancers, decliners, the exact median return and the advance-decline line per trade date and market."""

    def count_stocks_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    ticks = col("ticks")
    histogram = returns.groupBy(*_MARKET_DAY_KEY, "ticks").count()
    daily_stats = histogram.groupBy(*_MARKET_DAY_KEY).agg(
        count_stocks_where(ticks > 0).alias("advancers"),
        count_stocks_where(ticks < 0).alias("decliners"),
        count_stocks_where(ticks == 0).alias("unchanged"),
        (percentile(ticks, 0.5, col("count")) / TICKS_PER_UNIT).alias("median_return"),
    )
    return daily_stats.withColumn(
        "ad_line",
        F.sum(col("advancers") - col("decliners")).over(_cumulative_market_window()),
    )


def compute_market_index(bars: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """Compute a daily index per market (base 100), weighting returns by the market caps known before each date."""
    # The as-of join leaves the bars partitioned by stock, so the returns need no further shuffle.
    returns = with_change_rate(
        with_point_in_time_valuation(bars.select(*BAR_KEY, "close"), raw_listings)
    )
    constituents = plausible_returns(returns).filter(
        isnotnull("market_type") & (col("market_cap") > 0)
    )
    cap = col("market_cap").cast("double")
    daily_factors = constituents.groupBy(*_MARKET_DAY_KEY).agg(
        count(lit(1)).alias("stocks"),
        (1 + F.sum(cap * col("change_rate")) / F.sum(cap)).alias("day_factor"),
    )
    return daily_factors.withColumn(
        "index_level", 100 * product("day_factor").over(_cumulative_market_window())
    )


def compute_return_quantiles(returns: DataFrame) -> DataFrame:
    """Compute the exact median and tail percentiles of daily returns per market and month from a histogram."""
    group_cols = ["market_type", "month_start"]
    histogram = (
        returns.withColumn("month_start", trunc("trade_date", "month"))
        .groupBy(*group_cols, "ticks")
        .count()
    )
    window = Window.partitionBy(*group_cols).orderBy("ticks")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("count").over(window),
            "total": F.sum("count").over(full_window),
        }
    )

    def quantile(percent: int) -> Column:
        quantile_ticks = F.min(
            when(col("reached") * 100 >= col("total") * percent, col("ticks"))
        )
        return (quantile_ticks / TICKS_PER_UNIT).alias(f"p{percent:02d}")

    return cumulative.groupBy(*group_cols).agg(
        F.max("total").alias("return_count"), *map(quantile, _PERCENTILES)
    )


def compute_stock_beta(returns: DataFrame) -> DataFrame:
    """Compute each stock's beta and correlation against the equal-weighted return of its market."""
    returns = checkpoint(returns.select("stock_code", *_MARKET_DAY_KEY, "ticks"))
    # Dividing exact sums yields identical doubles for equal means, so a flat market has a variance of exactly 0.
    market_means = returns.groupBy(*_MARKET_DAY_KEY).agg(
        (F.sum("ticks") / count("ticks")).alias("market")
    )
    by_stock = lookup_join(returns, market_means, _MARKET_DAY_KEY).groupBy(
        "stock_code", "market_type"
    )
    betas = by_stock.agg(
        count(lit(1)).alias("days"),
        try_divide(covar_pop("ticks", "market"), var_pop("market")).alias("beta"),
        _safe_correlation("ticks", "market").alias("correlation"),
    )
    return betas.filter(col("days") >= MIN_COMMON_DAYS)


def compute_pairwise_correlations(
    raw_prices: DataFrame, universe: DataFrame
) -> DataFrame:
    """Compute the return correlation of every pair of stocks in `universe` over their common trade dates.

    The output is quadratic in the universe size, so stocks are hashed into blocks and each join key covers at most
    two blocks on one date. To find only each stock's nearest neighbors, use `find_similar_stocks`.
    """
    codes, num_stocks = checkpoint_and_count(universe.select("stock_code").distinct())
    returns = plausible_returns(
        build_price_fact(lookup_join(raw_prices, codes, ["stock_code"], "left_semi"))
    )
    returns = checkpoint(returns.select(*BAR_KEY, to_ticks(col("change_rate"))))
    num_blocks = num_stocks // _STOCKS_PER_BLOCK + 1

    def build_join_side(side: str, other_side: str) -> DataFrame:
        renamed = returns.toDF(f"code_{side}", "trade_date", side)
        with_block = renamed.withColumn(
            f"block_{side}", pmod(F.hash(f"code_{side}"), lit(num_blocks))
        )
        return with_block.withColumn(
            f"block_{other_side}", explode(sequence(lit(0), lit(num_blocks - 1)))
        )

    joined = build_join_side("a", "b").join(
        build_join_side("b", "a"), ["block_a", "block_b", "trade_date"]
    )
    by_pair = joined.filter(col("code_a") < col("code_b")).groupBy("code_a", "code_b")
    correlations = by_pair.agg(
        count(lit(1)).alias("days"), _safe_correlation("a", "b").alias("correlation")
    )
    return correlations.filter(col("days") >= MIN_COMMON_DAYS)


def _safe_correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null for a constant series, where `corr` would fail."""
    return try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))


def _cumulative_market_window() -> WindowSpec:
    return (
        Window.partitionBy("market_type")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
