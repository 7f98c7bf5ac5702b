"""Parsing of raw `date<TAB>shop<TAB>category<TAB>amount` lines into typed sales.

Each validation step keeps every row and records the first rejection reason in `status`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, lower, replace, size, split, when

from tallyhouse.functions.numbers import MONEY_TYPE, parse_cents, parse_double
from tallyhouse.functions.times import parse_day_first_date
from tallyhouse.operators.columns import with_column_no_pushdown

# Line statuses: valid, wrong field count, unparseable amount, unparseable date.
ACCEPTED = "ACCEPTED"
BAD_LINE = "BAD_LINE"
MAP_EXCEPTION = "MAP_EXCEPTION"
BAD_DATE = "BAD_DATE"

DOUBLE = "double"
_AMOUNT_PARSERS = {DOUBLE: parse_double, MONEY_TYPE: parse_cents}


def is_accepted() -> Column:
    return col("status") == ACCEPTED


def _reject_where_null(sales: DataFrame, column: str, reason: str) -> DataFrame:
    parse_failed = is_accepted() & col(column).isNull()
    return sales.withColumn(
        "status", when(parse_failed, reason).otherwise(col("status"))
    )


def split_sales_lines(lines: DataFrame) -> DataFrame:
    """Split each `line` into `date_text`, `shop`, `category` and `amount_text`, and add `status`.

    Trailing empty fields are dropped and exactly four must remain. Shop and category are lowercased
    but not trimmed, and quotes are treated as literal text, which is why the CSV reader is not used.
    """
    fields = split(expr("trim(TRAILING '\t' FROM line)"), "\t")
    with_fields = with_column_no_pushdown(lines, "_fields", fields)
    is_well_formed = size("_fields") == 4
    date, shop, category, amount = (
        when(is_well_formed, get("_fields", index)) for index in range(4)
    )
    return with_fields.withColumns(
        {
            "date_text": date,
            "shop": lower(shop),
            "category": lower(category),
            "amount_text": amount,
            "status": when(is_well_formed, ACCEPTED).otherwise(BAD_LINE),
        }
    ).drop("_fields")


def validate_sale_amounts(sales: DataFrame, amount_type: str = DOUBLE) -> DataFrame:
    """Parse `amount_text` into `amount`, accepting a comma or a point as the decimal separator.

    `DOUBLE` also accepts NaN, Infinity, hexadecimal and suffixed numbers; `MONEY_TYPE` is exact.
    """
    if amount_type not in _AMOUNT_PARSERS:
        raise ValueError(f"amount_type must be one of {list(_AMOUNT_PARSERS)}")
    normalized_text = replace("amount_text", lit(","), lit("."))
    parsed = with_column_no_pushdown(
        sales, "amount", _AMOUNT_PARSERS[amount_type](normalized_text)
    )
    return _reject_where_null(parsed, "amount", MAP_EXCEPTION)


def validate_sale_dates(sales: DataFrame) -> DataFrame:
    """Parse `date_text` (dd/MM/yyyy) into `sale_date`, marking invalid dates as `BAD_DATE`."""
    parsed = with_column_no_pushdown(
        sales, "sale_date", parse_day_first_date("date_text")
    )
    return _reject_where_null(parsed, "sale_date", BAD_DATE)


def parse_and_validate_lines(lines: DataFrame, amount_type: str) -> DataFrame:
    """Return every line with its parsed fields, `amount` and `status`. Dates are not validated."""
    return validate_sale_amounts(split_sales_lines(lines), amount_type)


def exact_sales(lines: DataFrame) -> DataFrame:
    """Return accepted sales with exact decimal amounts. Dates are not validated."""
    return parse_and_validate_lines(lines, MONEY_TYPE).filter(is_accepted())


def dated_sales(lines: DataFrame) -> DataFrame:
    """Return accepted sales with exact decimal amounts and a valid `sale_date`."""
    return validate_sale_dates(parse_and_validate_lines(lines, MONEY_TYPE)).filter(
        is_accepted()
    )
