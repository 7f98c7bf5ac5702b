"""Column expressions for parsing, summing and formatting numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    regexp_replace,
    rint,
    when,
)

from tallyhouse.functions import as_column

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

# Numeric literal patterns. The floating-point syntax matches Java's Double.valueOf.
_MANTISSA_PATTERN = r"(?:\d++(?:\.\d*+)?|\.\d++)"
_EXPONENT_PATTERN = r"[eE][+-]?\d++"
_HEX_FLOAT_PATTERN = (
    r"0[xX](?:\p{XDigit}++(?:\.\p{XDigit}*+)?|\.\p{XDigit}++)[pP][+-]?\d++"
)
_FLOAT_PATTERN = (
    r"^[\x00-\x20]*+[+-]?"
    rf"(?:(?:{_MANTISSA_PATTERN}(?:{_EXPONENT_PATTERN})?|{_HEX_FLOAT_PATTERN})[dDfF]?|NaN|Infinity)"
    r"[\x00-\x20]*+\z"
)
_DECIMAL_PATTERN = rf"^ *+[+-]?{_MANTISSA_PATTERN}(?:{_EXPONENT_PATTERN})? *+\z"
_SIMPLE_DECIMAL_PATTERN = r"^-?\d{1,16}\.\d\d\z"


def parse_double(text: Column | str) -> Column:
    """Parse `text` as a double, or null if invalid. Unlike a cast, this rejects `nan` and `inf`."""
    text = as_column(text)
    return when(text.rlike(_FLOAT_PATTERN), text.try_cast("double"))


def parse_cents(text: Column | str) -> Column:
    """Parse a decimal, rounding half away from zero to cents; null if invalid or out of range."""
    text = as_column(text)
    amount = text.try_cast(MONEY_TYPE)
    # Check the magnitude first: the decimal cast can take minutes on a huge exponent or digit count.
    magnitude = F.abs(text.try_cast("double"))
    guarded_amount = when(magnitude < 1e-3, lit(0).cast(MONEY_TYPE)).when(
        magnitude < 1e17, amount
    )
    return when(text.rlike(_SIMPLE_DECIMAL_PATTERN), amount).when(
        text.rlike(_DECIMAL_PATTERN), guarded_amount
    )


def parse_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse an optionally signed ASCII integer; null if padded, out of range or invalid."""
    text = as_column(text)
    return when(text.rlike(r"^[+-]?\d++\z"), text.try_cast(data_type))


def repeatable_sum(value: Column | str) -> Column:
    """Sum doubles so that the total does not depend on task completion order.

    Values below one billion in magnitude with at most six decimal places, which covers monetary
    amounts, are summed exactly in fixed point. Only the remaining values, including NaN and
    infinities, are summed as doubles.
    """
    value = as_column(value)
    scaled_value = rint(value * 1e6)
    is_exact = (F.abs(value) < 1e9) & (scaled_value / 1e6 == value)
    exact_sum = F.sum(when(is_exact, scaled_value.cast("bigint").cast("decimal(18,0)")))
    float_sum = F.sum(when(is_exact, 0.0).otherwise(value))
    return coalesce(exact_sum.cast("double"), lit(0.0)) / 1e6 + float_sum


def double_text(value: Column | str) -> Column:
    """Format a double with the fewest digits that round-trip, e.g. `12.0`, `1.5E7` or `1.0E-4`."""
    value = as_column(value)
    text = value.cast("string")
    # Before Java 19, some very large or small doubles get extra digits: 2E23 is 1.9999999999999998E23.
    candidates = [format_string(f"%.{precision}e", value) for precision in (14, 15, 16)]
    shortest = coalesce(
        *(
            when(candidate.try_cast("double") == value, candidate)
            for candidate in candidates
        )
    )
    trimmed = regexp_replace(shortest, r"(\.\d+?)0*e\+?(-?)0*", "$1E$2")
    return when(text.rlike(r"\d{15}E"), coalesce(trimmed, text)).otherwise(text)
