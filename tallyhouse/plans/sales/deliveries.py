"""Data quality reports for sales feeds. A delivery is one upload of a file, which may be resent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    count_if,
    create_map,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    trunc,
    when,
    zeroifnull,
)

from tallyhouse.functions.numbers import MONEY_TYPE, MONEY_TOTAL_TYPE
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.operators.ordered import (
    next_non_null,
    previous_non_null,
    with_window_measures,
)
from tallyhouse.plans.sales.parsing import (
    dated_sales,
    is_accepted,
    parse_and_validate_lines,
    validate_sale_dates,
)

# Key columns identify a file; version columns order its deliveries.
FILE_KEY_COLUMNS = ["feed", "file_name"]
VERSION_COLUMNS = ["received_at", "delivery_id"]


def compute_feed_quality(lines: DataFrame, late_after_days: int = 14) -> DataFrame:
    """Count deliveries, resent files, rejected lines and late-arriving sales per feed."""
    delay_days = datediff(col("received_at").cast("date"), "sale_date")
    line_counts = {
        "n_lines": F.count("*"),
        "unusable": count_if(~is_accepted()),
        "late": count_if(is_accepted() & (delay_days > late_after_days)),
    }
    per_delivery = (
        validate_sale_dates(parse_and_validate_lines(lines, MONEY_TYPE))
        .groupBy(*FILE_KEY_COLUMNS, "delivery_id")
        .agg(*(count.alias(name) for name, count in line_counts.items()))
    )
    per_feed = per_delivery.groupBy("feed").agg(
        F.count("*").alias("deliveries"),
        (F.count("*") - count_distinct("file_name")).alias("resent"),
        *(F.sum(name).alias(name) for name in line_counts),
    )
    return per_feed.withColumn("unusable_share", col("unusable") / col("n_lines"))


def diff_resent_files(lines: DataFrame) -> DataFrame:
    """Diff each resent file against its previous delivery, treating both as multisets of lines.

    Lines are weighted +1 in the new delivery and -1 in the previous one, so the comparison takes
    one aggregation and avoids a self-join of the lines.
    """
    deliveries = lines.select(*FILE_KEY_COLUMNS, *VERSION_COLUMNS).distinct()
    version_pairs = with_window_measures(
        deliveries,
        FILE_KEY_COLUMNS,
        VERSION_COLUMNS,
        previous_id=previous_non_null("delivery_id"),
    )
    signs = create_map("delivery_id", lit(1), "previous_id", lit(-1))
    signed_deliveries = version_pairs.filter(col("previous_id").isNotNull()).select(
        col("delivery_id").alias("resent_id"),
        "previous_id",
        explode(signs).alias("delivery_id", "sign"),
    )
    line_deltas = (
        join_aggregate(lines, signed_deliveries, ["delivery_id"])
        .groupBy("resent_id", "previous_id", "line")
        .agg(F.sum("sign").alias("surplus"))
    )
    count_delta, zero = col("surplus"), lit(0)
    return (
        parse_and_validate_lines(line_deltas, MONEY_TYPE)
        .groupBy(col("resent_id").alias("delivery_id"), "previous_id")
        .agg(
            F.sum(greatest(count_delta, zero)).alias("lines_added"),
            F.sum(greatest(-count_delta, zero)).alias("lines_removed"),
            zeroifnull(F.sum(count_delta * col("amount")))
            .cast(MONEY_TOTAL_TYPE)
            .alias("amount_change"),
        )
    )


def find_restatements(lines: DataFrame, closing_days: int = 7) -> DataFrame:
    """Find monthly shop totals that changed after the period close, `closing_days` after month end.

    Only a file's latest delivery is in effect at any point in time. `closed_total` is the total as
    of the close and `current_total` is the total now; late or corrected files make them differ.
    """
    deliveries = lines.select(*FILE_KEY_COLUMNS, *VERSION_COLUMNS).distinct()
    validity_intervals = with_window_measures(
        deliveries,
        FILE_KEY_COLUMNS,
        VERSION_COLUMNS,
        replaced_at=next_non_null("received_at"),
    )
    month = trunc("sale_date", "month").alias("sale_month")
    grouped_sales = dated_sales(lines).groupBy("delivery_id", "shop", month)
    amounts = grouped_sales.agg(F.sum("amount").alias("amount"))

    def sum_amount_if(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("amount")))).cast(MONEY_TOTAL_TYPE)

    close_date = date_add(add_months("sale_month", 1), closing_days)
    valid_from = col("received_at").cast("date")
    valid_to = col("replaced_at").cast("date")
    is_current = valid_to.isNull()
    was_current_at_close = (valid_from < close_date) & (
        is_current | (valid_to >= close_date)
    )
    return (
        amounts.join(validity_intervals, "delivery_id")
        .groupBy("shop", "sale_month")
        .agg(
            sum_amount_if(was_current_at_close).alias("closed_total"),
            sum_amount_if(is_current).alias("current_total"),
        )
        .filter(col("closed_total") != col("current_total"))
    )
