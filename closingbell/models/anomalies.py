"""Anomaly scoring of incoming bars against each stock's history.

Static validation rules miss a bar that is internally consistent but in the wrong unit, or that belongs to another
stock. A valid bar opens near the previous close, so each is compared with a reference price, the anchor: the stored
bar for the same date, or else the last trusted close, from a valid stored bar or an incoming bar that passed this check.
A rejected bar never becomes the anchor, however many similar bars follow it. Medians and quartiles are used
throughout, because the history also contains errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    element_at,
    exists,
    floor,
    get,
    greatest,
    hypot,
    inline,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    log,
    log10,
    percentile_approx,
    rint,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    unix_date,
    weekday,
    when,
)

from closingbell.functions.arrays import evaluate_once
from closingbell.functions.numbers import median_of_three
from closingbell.history.splits import OVERNIGHT_TOLERANCE, match_split_ratio
from closingbell.marts.prices import (
    DAILY_PRICE_LIMIT,
    price_level,
    stock_date_window,
    cleaned_price,
    is_within_daily_limit,
)
from closingbell.operators.skew import lookup_join, salted_join
from closingbell.runtime import checkpoint
from closingbell.sources.tables import BAR_KEY, PRICE_COLUMNS

# The robust z-score at which a bar is equally likely to be valid or an error.
ANOMALY_THRESHOLD_SIGMAS = 6.0

# Prior spreads of the log overnight gap, return, range and volume, weighted as `_PRIOR_BARS` bars of history.
_PRIOR_SPREADS = {"gap": 0.01, "move": 0.03, "range": 0.02, "size": 0.8}
_PRIOR_BARS = 10
_IQR_PER_SIGMA = 1.349
# Added to the overnight gap's spread to allow for news-driven jumps, which the quartiles don't capture.
_NEWS = 0.01
# For a stock without history, the anchor is the median of its incoming bars, treated as this many days old.
_UNANCHORED_DAYS = 3


def score_bars(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Add robust z-scores and an `error_score` from 0 to 1 to each incoming bar.

    `price_deviation` compares the open with `expected_price`, the anchor; `range_deviation` and
    `volume_deviation` compare with the stock's medians. `reason` names the largest deviation of a `suspect`
    bar. A deviation is null when it has no baseline, and for the zero volume of a trading halt.

    The anchor is adjusted for a jump only if it looks like a split: a simple ratio that persists to a later incoming
    day. A power of ten could be a unit error, so it must also appear within one download (the same `ingested_at`).
    """
    incoming = checkpoint(incoming)
    bars = salted_join(
        incoming, _build_daily_context(incoming, history), BAR_KEY, "left"
    ).fillna({"range_usual": 0.0})

    excess_range = (
        _safe_log(greatest(*PRICE_COLUMNS))
        - _safe_log(least(*PRICE_COLUMNS))
        - col("range_usual")
    )
    # Floor the scale, since any stock can legitimately move up to the daily price limit.
    range_scale = greatest(
        col("move_spread") + col("range_spread"),
        lit(float(DAILY_PRICE_LIMIT) / ANOMALY_THRESHOLD_SIGMAS),
    )
    volume = col("volume")
    deviations = {
        "price": _price_deviation_score(col("open"), col("view")),
        "range": greatest(excess_range, lit(0.0)) / range_scale,
        "volume": when(
            volume != 0,
            F.abs(_safe_log(volume) - col("size_usual")) / col("size_spread"),
        ),
    }
    deviation_columns = (
        value.alias(f"{name}_deviation") for name, value in deviations.items()
    )
    scored = bars.select(
        *incoming.columns, col("view.price").alias("expected_price"), *deviation_columns
    )

    max_deviation = greatest(*(f"{name}_deviation" for name in deviations))
    is_suspect = max_deviation > ANOMALY_THRESHOLD_SIGMAS
    reason = coalesce(
        *(when(col(f"{name}_deviation") == max_deviation, name) for name in deviations)
    )
    odds = F.pow(max_deviation / ANOMALY_THRESHOLD_SIGMAS, 4)
    return scored.withColumns(
        {
            "error_score": odds / (1 + odds),
            "suspect": is_suspect,
            "reason": when(is_suspect, reason),
        }
    )


def _price_deviation_score(open_price: Column, reference: Column) -> Column:
    """Return the log distance from the open to the reference price, in units of spread.

    A bar that opens nearer the last rejected close uses the narrower spread, so an ageing anchor doesn't let it pass.
    """
    distance = F.abs(_safe_log(open_price) - log(reference["price"]))
    is_nearer_rejected = (
        F.abs(_safe_log(open_price) - log(reference["rejected"]["price"])) < distance
    )
    return distance / when(
        is_nearer_rejected, least(reference["rejected"]["spread"], reference["spread"])
    ).otherwise(reference["spread"])


def _build_daily_context(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return the reference state (`view`) and the stock's statistics from `history` per stock and incoming day."""
    prices = {name: cleaned_price(name).cast("double") for name in ("open", "close")}
    measures = {
        "range": log(greatest(*PRICE_COLUMNS)) - log(least(*PRICE_COLUMNS)),
        "size": log("volume"),
    }
    history = lookup_join(
        history, incoming.select("stock_code").distinct(), ["stock_code"], "left_semi"
    )
    stored = history.select(
        *BAR_KEY, *_alias_columns(level=price_level(), **prices, **measures)
    ).dropna(subset="level")

    window = stock_date_window()
    level = col("level")
    neighbours = lag(level).over(window), coalesce(
        lead(level).over(window), lag(level, 2).over(window)
    )
    previous_close = lag("close").over(window)
    stored = stored.withColumns(
        {
            "sound": coalesce(
                is_within_daily_limit(level, median_of_three(level, *neighbours)),
                lit(True),
            ),
            "gap": log(col("open") / previous_close),
            "move": log(col("close") / previous_close),
        }
    )

    # Summarise each day's incoming versions by their median, minimum and maximum, however many there are.
    version = when(price_level().isNotNull(), struct(*_alias_columns(**prices)))
    median_version = struct(
        *(
            percentile_approx(price, 0.5, 100).alias(name)
            for name, price in prices.items()
        )
    )
    incoming_versions = incoming.groupBy(*BAR_KEY).agg(
        array(median_version, F.min(version), F.max(version)).alias("versions")
    )
    days = stored.join(incoming_versions, list(BAR_KEY), "full").withColumn(
        "day", _business_day_index(col("trade_date"))
    )

    day, is_valid = col("day"), col("sound")
    last_valid_anchor = last(
        when(is_valid, _anchor_struct(day, col("close"))), ignorenulls=True
    )
    stored_anchor = when(is_valid, _anchor_struct(day - 1, col("open"))).otherwise(
        last_valid_anchor.over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    incoming_days = collect_list(
        when(isnotnull("versions"), struct("trade_date", "day", "known", "versions"))
    )
    sorted_measures = (
        sort_array(collect_list(when(isnotnull("size"), col(n)))).alias(n)
        for n in _PRIOR_SPREADS
    )
    stocks = (
        days.withColumn("known", stored_anchor)
        .groupBy("stock_code")
        .agg(sort_array(incoming_days).alias("days"), *sorted_measures)
    )

    profiles = stocks.select(
        "stock_code",
        "days",
        *(stat for name in _PRIOR_SPREADS for stat in _median_and_spread(name)),
    )
    profiles = profiles.join(
        _download_price_ratio_bounds(incoming), "stock_code", "left"
    )
    return profiles.select("*", inline(_daily_reference_states(col("days")))).drop(
        "days", "jumps"
    )


def _download_price_ratio_bounds(incoming: DataFrame) -> DataFrame:
    """Return each stock's minimum and maximum ratio of first to last price level within a download."""
    dated_level = when(
        price_level().isNotNull(), struct("trade_date", price_level().alias("level"))
    )
    ratios = incoming.groupBy("stock_code", "ingested_at").agg(
        (F.min(dated_level).level / F.max(dated_level).level).alias("jump")
    )
    return ratios.groupBy("stock_code").agg(
        array(F.min("jump"), F.max("jump")).alias("jumps")
    )


def _daily_reference_states(days: Column) -> Column:
    """Compute each incoming day's reference state, advancing the anchor to the day's best version if it passes."""
    last_day = element_at(days, -1)

    def adjust_for_split(price: Column, current_day: Column) -> Column:
        open_price = current_day["versions"][0]["open"]

        def apply_split_ratio(ratio: Column) -> Column:
            is_persistent = (
                last_day["day"] > current_day["day"]
            ) & is_within_daily_limit(last_day["versions"][0]["open"], open_price)
            is_power_of_ten = F.abs(log10(ratio) - rint(log10(ratio))) < 1e-9
            return when(
                is_persistent
                & (
                    ~is_power_of_ten
                    | exists("jumps", lambda jump: is_within_daily_limit(jump, ratio))
                ),
                price / ratio,
            )

        return coalesce(
            evaluate_once(
                match_split_ratio(price / open_price, lit(OVERNIGHT_TOLERANCE / 2)),
                apply_split_ratio,
            ),
            price,
        )

    def process_day(state: Column, current_day: Column) -> Column:
        anchor = when(
            current_day["known"]["day"] >= state["anchor"]["day"], current_day["known"]
        ).otherwise(state["anchor"])
        gap_days = greatest(current_day["day"] - anchor["day"] - 1, lit(0))
        spread = hypot(col("gap_spread") + _NEWS, col("move_spread") * sqrt(gap_days))

        def update_state(reference: Column) -> Column:
            def score_version(version: Column) -> Column:
                return struct(
                    *_alias_columns(
                        deviation=_price_deviation_score(version["open"], reference),
                        close=version["close"],
                    )
                )

            best_version = array_min(transform(current_day["versions"], score_version))
            is_accepted = best_version["deviation"] <= ANOMALY_THRESHOLD_SIGMAS
            min_spread = least(reference["rejected"]["spread"], reference["spread"])
            rejected = struct(
                *_alias_columns(price=best_version["close"], spread=min_spread)
            )
            return _scan_state_struct(
                when(
                    is_accepted,
                    _anchor_struct(current_day["day"], best_version["close"]),
                ).otherwise(anchor),
                when(~is_accepted, rejected),
                array_append(
                    state["views"],
                    struct(
                        *_alias_columns(
                            trade_date=current_day["trade_date"], view=reference
                        )
                    ),
                ),
            )

        price = adjust_for_split(anchor["price"], current_day)
        return evaluate_once(
            struct(
                *_alias_columns(price=price, spread=spread, rejected=state["rejected"])
            ),
            update_state,
        )

    sorted_opens = sort_array(
        array_compact(transform(days, lambda day: day["versions"][0]["open"]))
    )
    fallback_anchor = _anchor_struct(
        days[0]["day"] - _UNANCHORED_DAYS,
        get(sorted_opens, floor(size(sorted_opens) / 2).cast("int")),
    )
    rejected_type = "struct<price: double, spread: double>"
    references_type = f"array<struct<trade_date: date, view: struct<price: double, spread: double, rejected: {rejected_type}>>>"
    initial_state = _scan_state_struct(
        coalesce(days[0]["known"], fallback_anchor),
        lit(None).cast(rejected_type),
        array().cast(references_type),
    )
    return aggregate(days, initial_state, process_day)["views"]


def _scan_state_struct(anchor: Column, rejected: Column, references: Column) -> Column:
    return struct(*_alias_columns(anchor=anchor, rejected=rejected, views=references))


def _anchor_struct(day: Column, price: Column) -> Column:
    return struct(*_alias_columns(day=day, price=price))


def _alias_columns(**columns: Column) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _business_day_index(date: Column) -> Column:
    """Return a sequential weekday index, so weekends don't count as gaps. Day -3 of the Unix epoch was a Monday."""
    return floor((unix_date(date) + 3) / 7) * 5 + least(weekday(date), lit(4))


def _median_and_spread(name: str) -> tuple[Column, Column]:
    """Return the median and spread of a sorted array column, shrinking the spread toward the prior in small samples."""
    num_bars = array_size(name)
    q1, median, q3 = (
        get(name, (num_bars * quantile).cast("int")) for quantile in (0.25, 0.5, 0.75)
    )
    sample_spread = coalesce((q3 - q1) / _IQR_PER_SIGMA, lit(0.0))
    spread = (sample_spread * num_bars + _PRIOR_SPREADS[name] * _PRIOR_BARS) / (
        num_bars + _PRIOR_BARS
    )
    return median.alias(f"{name}_usual"), spread.alias(f"{name}_spread")


def _safe_log(value: Column) -> Column:
    """Return the log of `value` clamped to at least 0.01, so non-positive values fall far below valid ones."""
    return log(greatest(value, lit(0.01)))
