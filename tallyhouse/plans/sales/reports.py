"""Sales reports by period and category.

Every report pre-aggregates the sales, so a window partition holds at most one row per day or month
of a shop, regardless of that shop's sales volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    lag,
    trunc,
    try_divide,
    unix_date,
    year,
)

from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE
from tallyhouse.operators.ranking import top_n_per_group


def compute_daily_totals(sales: DataFrame) -> DataFrame:
    """Sum sales by shop and `sale_date`. Days without sales have no row."""
    return sales.groupBy("shop", "sale_date").agg(F.sum("amount").alias("total"))


def compute_monthly_totals(sales: DataFrame) -> DataFrame:
    """Count and sum sales by shop, category and `sale_month` (the first day of the month)."""
    month = trunc("sale_date", "month").alias("sale_month")
    return sales.groupBy("shop", "category", month).agg(
        count("*").alias("n_sales"), F.sum("amount").alias("total")
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two decimals in full double precision, returning null if `denominator` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def build_monthly_cube(sales: DataFrame) -> DataFrame:
    """Build a sales cube by shop, category and month. A null dimension marks a subtotal."""
    return (
        compute_monthly_totals(sales)
        .cube("shop", "category", "sale_month")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            F.sum("total").cast(MONEY_TOTAL_TYPE).alias("total"),
        )
    )


def rank_top_categories(sales: DataFrame, limit: int = 3) -> DataFrame:
    """Return each shop's top `limit` categories by total, with their `share` of its sales."""
    category_totals = sales.groupBy("shop", "category").agg(
        F.sum("amount").alias("total")
    )
    shop_totals = category_totals.groupBy("shop").agg(
        F.sum("total").alias("shop_total")
    )
    share = _safe_divide(col("total"), col("shop_total")).alias("share")
    return (
        top_n_per_group(category_totals, ["shop"], [desc("total"), "category"], limit)
        .join(shop_totals, "shop")
        .select("shop", "place", "category", "total", share)
    )


def compute_daily_trend(sales: DataFrame) -> DataFrame:
    """Return daily sales per shop with a trailing seven-day total and a running total."""
    daily_window = Window.partitionBy("shop").orderBy(unix_date("sale_date"))

    def rolling_total(start_offset: int) -> Column:
        return (
            F.sum("total")
            .over(daily_window.rangeBetween(start_offset, 0))
            .cast(MONEY_TOTAL_TYPE)
        )

    return compute_daily_totals(sales).withColumns(
        {
            "week_total": rolling_total(-6),
            "running_total": rolling_total(Window.unboundedPreceding),
        }
    )


def compute_month_over_month(sales: DataFrame) -> DataFrame:
    """Compare monthly sales per shop and category with the previous calendar month."""
    month_index = year("sale_month") * 12 + F.month("sale_month")
    previous_month_window = (
        Window.partitionBy("shop", "category").orderBy(month_index).rangeBetween(-1, -1)
    )
    previous_total = col("previous_total")
    return (
        compute_monthly_totals(sales)
        .drop("n_sales")
        .withColumn("previous_total", F.max("total").over(previous_month_window))
        .withColumn(
            "growth", _safe_divide(col("total") - previous_total, F.abs(previous_total))
        )
    )


def find_reporting_gaps(sales: DataFrame, min_days: int = 3) -> DataFrame:
    """Find gaps of at least `min_days` days between a shop's consecutive sale dates."""
    previous_sale_date = lag("sale_date").over(
        Window.partitionBy("shop").orderBy("sale_date")
    )
    sale_dates = sales.select("shop", "sale_date").distinct()
    return sale_dates.select(
        "shop",
        date_add(previous_sale_date, 1).alias("first_day"),
        date_sub("sale_date", 1).alias("last_day"),
        (datediff("sale_date", previous_sale_date) - 1).alias("missing_days"),
    ).filter(col("missing_days") >= min_days)
