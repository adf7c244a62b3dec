"""Point-in-time views of each stock, derived from the listings log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    size,
    struct,
    when,
)

from closingbell.functions.times import date_of
from closingbell.history.calendars import Calendar
from closingbell.marts.prices import stock_date_window, collect_trade_dates
from closingbell.marts.stocks import (
    NUMERIC_COLUMNS,
    UNIVERSE_SIZE,
    market_cap_desc,
    parse_numeric_columns,
)
from closingbell.operators.asof import asof_join
from closingbell.operators.ordered import consecutive_runs
from closingbell.operators.skew import lookup_join
from closingbell.operators.versions import (
    first_per_key,
    latest_per_key,
    recency,
    top_per_key,
)
from closingbell.runtime import checkpoint
from closingbell.sources.tables import BAR_KEY


def get_latest_daily_listings(raw_listings: DataFrame) -> DataFrame:
    """Return the latest raw listing per stock and crawl date, with the crawl date as `trade_date`."""
    return latest_per_key(_with_trade_date(raw_listings), BAR_KEY)


def build_validity_periods(raw_listings: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each stock's name and market. `valid_to` is exclusive, and null if current."""
    listings = first_per_key(
        _with_trade_date(raw_listings), ["stock_code", "ingested_at"], [desc("id")]
    )
    runs = consecutive_runs(
        checkpoint(
            listings.select("stock_code", "ingested_at", "stock_name", "market_type")
        ),
        keys=["stock_code"],
        order=["ingested_at"],
        label=struct("stock_name", "market_type"),
        totals={"listings": lit(1)},
    )
    bounds = col("first.ingested_at").alias("valid_from"), col(
        "next.ingested_at"
    ).alias("valid_to")
    return runs.select("stock_code", *bounds, "label.*", "listings")


def with_point_in_time_valuation(bars: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """Add the market and metrics from the stock's latest listing before each bar's date, avoiding look-ahead bias."""
    listings = get_latest_daily_listings(raw_listings).withColumns(
        parse_numeric_columns()
    )
    valuations = listings.select(
        *BAR_KEY, col("ingested_at").alias("listed_at"), "market_type", *NUMERIC_COLUMNS
    )
    return asof_join(bars, valuations, ["stock_code"], "trade_date")


def compute_universe_turnover(
    raw_listings: DataFrame, universe_size: int = UNIVERSE_SIZE
) -> DataFrame:
    """Recompute the top stocks by market cap as of each crawl, and return those that `entered` or `left`."""
    calendar = Calendar(collect_trade_dates(_with_trade_date(raw_listings)))
    listings = (
        get_latest_daily_listings(raw_listings)
        .withColumns(parse_numeric_columns())
        .select(*BAR_KEY, "market_cap")
    )
    intervals = checkpoint(
        listings.withColumn("until", lead("trade_date").over(stock_date_window()))
    )
    crawl_dates = explode(calendar.days_between(col("trade_date"), col("until")))
    snapshots = intervals.select(
        crawl_dates.alias("crawl_date"), "stock_code", "market_cap"
    )

    window = Window.partitionBy("stock_code").orderBy("crawl_date")
    position = calendar.position(col("crawl_date"))
    in_previous = lag(position).over(window).eqNullSafe(position - 1)
    in_next = lead(position).over(window).eqNullSafe(position + 1)
    change_dates = {
        "entered": when(~in_previous, col("crawl_date")),
        "left": when(~in_next, calendar.day(position + 1)),
    }
    constituents = top_per_key(
        snapshots, ["crawl_date"], market_cap_desc(), universe_size
    )
    changes = constituents.withColumns(change_dates).unpivot(
        "stock_code", list(change_dates), "move", "crawl_date"
    )
    join_keys = ["crawl_date", "stock_code"]
    return lookup_join(snapshots, changes.dropna(), join_keys).select(
        *join_keys, "move", "market_cap"
    )


def find_delisted_stocks(
    raw_listings: DataFrame, min_missed_crawls: int = 2
) -> DataFrame:
    """Return stocks absent from their market's last `min_missed_crawls` or more crawls. They remain in the dimension.

    A stock's market is its latest non-null `market_type`. A market counts as crawled on every date on which it
    has at least one listing. Listings with a null market are treated as a separate market.
    """
    listings = _with_trade_date(raw_listings)
    stocks = listings.groupBy("stock_code").agg(
        max_by("market_type", when(isnotnull("market_type"), recency())).alias(
            "market_type"
        ),
        F.min("trade_date").alias("first_listed"),
        F.max("trade_date").alias("last_listed"),
    )
    market_key = struct("market_type").alias("market")
    market_crawls = listings.groupBy(market_key).agg(
        collect_set("trade_date").alias("crawls")
    )
    missed_crawls = size(
        F.filter("crawls", lambda crawl_date: crawl_date > col("last_listed"))
    ).alias("missed_crawls")
    stock_stats = lookup_join(
        stocks.select("*", market_key), market_crawls, ["market"]
    ).select(*stocks.columns, missed_crawls)
    return stock_stats.filter(col("missed_crawls") >= min_missed_crawls)


def _with_trade_date(raw_listings: DataFrame) -> DataFrame:
    valid_listings = raw_listings.filter(
        isnotnull("stock_code") & isnotnull("ingested_at")
    )
    return valid_listings.withColumn("trade_date", date_of("ingested_at"))
