"""Daily sales forecasting per shop."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    get,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE
from tallyhouse.plans.sales.reports import compute_daily_totals


def _median(values: Column) -> Column:
    """Return the median of an array, or null if it is empty."""
    sorted_values = sort_array(values)
    last_index = size(values) - 1
    lower, upper = (
        get(sorted_values, round_fn(last_index / 2).cast("int"))
        for round_fn in (floor, ceil)
    )
    return (lower + upper) / 2


def forecast_daily_sales(
    sales: DataFrame, first_day: date, days: int = 14, history_weeks: int = 8
) -> DataFrame:
    """Forecast `days` days starting at `first_day` from earlier sales only, alongside `actual` sales.

    The forecast is the median of the shop's totals on the same weekday over the previous
    `history_weeks` weeks. Days with no sales count as zero after the shop's first sale. The median
    captures weekly seasonality, is robust to holidays and mistyped amounts, and minimizes absolute
    error.
    """
    start = lit(first_day)
    end = lit(first_day + timedelta(days=days - 1))
    sale_date = col("sale_date")
    in_date_range = sale_date.between(first_day - timedelta(weeks=history_weeks), end)
    # The map is bounded: at most one entry per day in the lookback window and forecast horizon.
    totals_by_day = map_from_entries(
        collect_list(when(in_date_range, struct("sale_date", "total")))
    )
    shops = (
        compute_daily_totals(sales)
        .groupBy("shop")
        .agg(F.min(sale_date).alias("opened"), totals_by_day.alias("by_day"))
        .filter(col("opened") < start)
    )

    def lookup_total(day: Column) -> Column:
        return zeroifnull(try_element_at("by_day", day)).cast(MONEY_TOTAL_TYPE)

    weekday_offset = datediff(sale_date, start) % 7
    same_weekdays = array(
        *(
            date_add(start, weekday_offset - 7 * weeks_ago)
            for weeks_ago in range(1, history_weeks + 1)
        )
    )
    history = transform(
        F.filter(same_weekdays, lambda day: day >= col("opened")), lookup_total
    )
    return shops.withColumn("sale_date", explode(sequence(start, end))).select(
        "shop",
        "sale_date",
        lookup_total(sale_date).alias("actual"),
        zeroifnull(_median(history)).cast("double").alias("forecast"),
    )
