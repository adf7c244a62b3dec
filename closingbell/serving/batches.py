"""Serve batches of read requests using joins.

Each request joins to at most one row: a stock's history is first aggregated into an array, which has at
most one entry per calendar day. The joins are salted because requests are skewed towards a few stocks.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
    when,
)

from closingbell.operators.skew import salted_join
from closingbell.serving.reads import ROW_LIMITS, to_response_records
from closingbell.sources.tables import (
    BAR_KEY,
    OHLCV_COLUMNS,
    DIM_STOCK,
    FACT_DAILY_PRICE,
)


def serve_stock_lookups(requests: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return one row per "stock" request, with a `found` flag and the matching stock record, if any."""
    lookups = requests.filter(col("endpoint") == "stock").select(
        "request_id", "stock_code"
    )
    records = to_response_records(dimension, DIM_STOCK).drop("updated_at")
    responses = salted_join(lookups, records, ["stock_code"], "left")
    return responses.select(
        "request_id", isnotnull("stock_name").alias("found"), *records.columns
    )


def serve_price_requests(requests: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the latest bars for each valid "prices" request's stock and date range; `place` 1 is the latest."""
    price_requests = requests.filter(col("endpoint") == "prices").withColumn(
        "row_limit", _effective_limit()
    )
    price_requests = price_requests.select(
        "request_id", "stock_code", "start_date", "end_date", "row_limit"
    )
    bars = sort_array(
        collect_list(struct("trade_date", *OHLCV_COLUMNS, "change_rate")), asc=False
    )
    histories = (
        to_response_records(fact, FACT_DAILY_PRICE)
        .groupBy("stock_code")
        .agg(bars.alias("bars"))
    )
    # Force a sort-merge join to spread a hot key's salts across tasks even when the requests could be broadcast.
    matched = salted_join(
        price_requests.dropna(subset=["stock_code", "row_limit"]),
        histories.hint("merge"),
        ["stock_code"],
        row_cost=ROW_LIMITS["prices"].default,
    )
    latest_bars = F.slice(
        F.filter("bars", lambda bar: _in_date_range(bar.trade_date)),
        1,
        col("row_limit"),
    )
    responses = matched.select(
        "request_id", "stock_code", posexplode(latest_bars).alias("at", "bar")
    )
    return responses.select(
        "request_id", (col("at") + 1).alias("place"), "stock_code", "bar.*"
    )


def get_invalid_limit_requests(requests: DataFrame) -> DataFrame:
    """Return the requests rejected for an out-of-range limit."""
    return requests.filter(
        col("endpoint").isin(list(ROW_LIMITS)) & _effective_limit().isNull()
    )


def classify_requests(
    requests: DataFrame,
    stocks: DataFrame,
    bars: DataFrame,
    summary: DataFrame,
    quality_log: DataFrame,
) -> DataFrame:
    """Classify each request as `ok`, `not_found` or `invalid`, and count the rows it would return."""
    endpoint = col("endpoint")
    complete_stocks = stocks.filter(DIM_STOCK.is_complete())
    bars_by_stock = bars.select(*BAR_KEY).groupBy(col("stock_code").alias("argument"))
    stats_by_endpoint = {
        "stock": complete_stocks.select(
            col("stock_code").alias("argument"), lit(1).alias("count")
        ),
        "stocks": _count_by_filter(complete_stocks, "market_type"),
        "prices": bars_by_stock.agg(collect_list("trade_date").alias("dates")),
        "summary": _count_by_filter(summary, "market_type"),
        "logs": _count_by_filter(quality_log, "status"),
    }
    stats_lookup = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (
            df.withColumn("endpoint", lit(name))
            for name, df in stats_by_endpoint.items()
        ),
    )
    argument = (
        when(endpoint.isin("stock", "prices"), col("stock_code"))
        .when(endpoint == "logs", coalesce("status", lit("")))
        .otherwise(coalesce("market_type", lit("")))
    )
    limit = when(endpoint == "stock", 1).otherwise(_effective_limit())
    normalised_requests = requests.select(
        "request_id",
        "endpoint",
        "start_date",
        "end_date",
        argument.alias("argument"),
        limit.alias("row_limit"),
    )

    is_valid = isnotnull("argument") & isnotnull("row_limit")
    match_count = coalesce(
        array_size(F.filter("dates", _in_date_range)), "count", lit(0)
    )
    outcome = (
        when(~is_valid, "invalid")
        .when((endpoint == "stock") & isnull("count"), "not_found")
        .otherwise("ok")
    )
    return salted_join(
        normalised_requests, stats_lookup, ["endpoint", "argument"], "left"
    ).select(
        "request_id",
        "endpoint",
        outcome.alias("outcome"),
        when(is_valid, least(match_count, "row_limit")).alias("result_rows"),
    )


def _effective_limit() -> Column:
    """Return a request's effective limit, or null if it is out of range or the endpoint takes no limit."""
    endpoint = col("endpoint")
    requested_limit = col("row_limit")
    return coalesce(
        *(
            when(endpoint == name, limit.applied(requested_limit))
            for name, limit in ROW_LIMITS.items()
        )
    )


def _in_date_range(day: Column) -> Column:
    return day.between(coalesce("start_date", day), coalesce("end_date", day))


def _count_by_filter(df: DataFrame, column: str) -> DataFrame:
    """Count the rows matching each filter `argument`; "" matches all rows."""
    arguments = array_compact(array(lit(""), nullif(col(column), lit(""))))
    return df.select(explode(arguments).alias("argument")).groupBy("argument").count()
