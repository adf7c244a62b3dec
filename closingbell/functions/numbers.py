"""Parsing of scraped numbers, and arithmetic that rounds exactly once, half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    isnan,
    least,
    lit,
    replace,
    try_divide,
    when,
)

from closingbell.sources.tables import RATE, RATIO

TICKS_PER_UNIT = 10_000

_MANTISSA = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = rf"\A\s*+[+-]?{_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,3}})?\s*+\z"
# Values that are or underflow to 0, but that a cast would reject ("0e50") or try to expand in full ("1e-999999999").
_ZERO_OR_UNDERFLOW_PATTERN = rf"\A\s*+[+-]?(?:(?:0++\.?0*+|\.0++)[eE][+-]?[0-9]++|{_MANTISSA}[eE]-0*+[0-9]{{4,}})\s*+\z"
_LONG_LIMIT = 2.0**63
# Below this magnitude, a price difference times 2 * TICKS_PER_UNIT fits in 64 bits.
_SMALL_PRICE = 10**14


def has_value(text: Column) -> Column:
    """Return true if scraped text contains anything besides thousands separators, "N/A" and whitespace."""
    return _strip_separators_and_na(text).rlike(r"\S")


def parse_ratio(text: Column) -> Column:
    """Parse a scraped ratio to two decimal places; malformed or out-of-range values become null."""
    return _parse_decimal(text, RATIO)


def parse_whole(text: Column) -> Column:
    """Parse a scraped amount as a 64-bit integer; malformed or out-of-range values become null."""
    # Spark treats a cast from 20 digits or fewer as lossless, and would optimize it out of a filter.
    return _parse_decimal(text, "decimal(21,0)").try_cast("bigint")


def _parse_decimal(text: Column, data_type: str) -> Column:
    # The pattern rejects non-ASCII digits, which a cast would accept.
    cleaned = _strip_separators_and_na(text)
    parsed = when(cleaned.rlike(_NUMBER_PATTERN), cleaned.try_cast(data_type))
    return coalesce(
        parsed, when(cleaned.rlike(_ZERO_OR_UNDERFLOW_PATTERN), lit(0).cast(data_type))
    )


def _strip_separators_and_na(text: Column) -> Column:
    return replace(replace(text, lit(",")), lit("N/A"))


def is_missing(value: Column) -> Column:
    """Return true if the value is null or NaN."""
    return value.isNull() | isnan(value)


def fits_whole(value: Column) -> Column:
    """Return true if a double can be truncated to a 64-bit integer. A cast alone would accept 2^63."""
    return (value >= -_LONG_LIMIT) & (value < _LONG_LIMIT)


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide integers and round to the nearest integer, half away from zero. `divisor` must be positive."""
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    return call_function("div", dividend * 2 + rounding_offset, divisor * 2)


def change_rate(close: Column, previous: Column) -> Column:
    """Return the relative change from `previous` to `close` to four decimal places; null unless `previous` is positive.

    Doubles round ties such as 20000 to 19999 incorrectly, and decimal division is slow, so typical prices use
    64-bit integers and only extreme values fall back to decimals.
    """
    fits_long = close.between(-_SMALL_PRICE, _SMALL_PRICE) & previous.between(
        1, _SMALL_PRICE
    )
    previous_decimal = previous.cast("decimal(19,0)")
    change_decimal = close.cast("decimal(19,0)") - previous_decimal
    ticks = when(
        fits_long, rounded_quotient((close - previous) * TICKS_PER_UNIT, previous)
    ).when(
        F.abs(change_decimal) < previous_decimal * 10**7,
        rounded_quotient(change_decimal * TICKS_PER_UNIT, previous_decimal),
    )
    return (ticks.try_cast("decimal(10,0)") * Decimal("0.0001")).cast(RATE)


def to_ticks(rate: Column) -> Column:
    """Convert a change rate to integer basis points for fast, exact summation."""
    return (rate * TICKS_PER_UNIT).cast("bigint")


def to_hundredths(ratio: Column) -> Column:
    """Convert a valuation ratio to integer hundredths for fast, exact summation."""
    return (ratio * 100).cast("bigint")


def mean_ratio(hundredths: Column, count: Column) -> Column:
    """Compute the mean of `count` ratios from their sum. `avg` rounds to six places first, causing double rounding."""
    mean = when(count > 0, rounded_quotient(hundredths.cast("decimal(19,0)"), count))
    return (mean.cast("decimal(10,0)") * Decimal("0.01")).cast(RATIO)


def wide_sum(value: Column) -> Column:
    """Sum 64-bit integers exactly, as a decimal to avoid overflow. Use `try_cast` to convert back to bigint."""
    return F.sum(value.cast("decimal(28,0)"))


def median_of_three(first: Column, second: Column, third: Column) -> Column:
    """Return the median of three values, or the larger of two if one is null."""
    return greatest(least(first, second), least(greatest(first, second), third))


def share(part: Column, total: Column) -> Column:
    """Return `part / total`, or 0 when `total` is 0."""
    return coalesce(try_divide(part, total), lit(0.0))


def format_fixed(value: Column, decimal_places: int) -> Column:
    """Format a double to fixed decimal places, rounding half to even: 1/32 gives "0.0312"."""
    return call_function("format_number", value, lit("0." + "0" * decimal_places))
