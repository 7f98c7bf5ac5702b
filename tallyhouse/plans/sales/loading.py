"""Incremental loading of deliveries into the sales tables.

A batch must contain complete deliveries. Each job tracks the deliveries it has processed, so loads
are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, trunc, when

from tallyhouse.functions.numbers import MONEY_TYPE
from tallyhouse.operators.ranking import latest_per_key, filter_new_or_updated
from tallyhouse.plans.sales.deliveries import FILE_KEY_COLUMNS, VERSION_COLUMNS
from tallyhouse.plans.sales.parsing import (
    DOUBLE,
    is_accepted,
    parse_and_validate_lines,
    validate_sale_dates,
)
from tallyhouse.plans.sales.totals import select_rejected_lines
from tallyhouse.storage.merges import add_up, not_yet_in, partitions_of
from tallyhouse.storage.scratch import materialize, scratch_scope
from tallyhouse.storage.store import Append, Store, Table

SALES = Table(
    "sales",
    "delivery_id bigint, line_no bigint, sale_date date, shop string, category string,"
    " amount decimal(18,2), sale_month date",
    partition="sale_month",
    few_partitions=True,
)
QUARANTINE = Table(
    "quarantine",
    "delivery_id bigint, line_no bigint, feed string, line string, reason string",
    keys=("delivery_id", "line_no"),
)
LOADED_DELIVERIES = Table(
    "loaded_deliveries", "delivery_id bigint", keys=("delivery_id",)
)
TOTALS = Table(
    "totals",
    "shop string, category string, n_sales bigint, total decimal(28,2)",
    keys=("shop", "category"),
    fold=add_up,
)
# The latest delivery of each file, and the totals of every delivery applied so far.
LATEST_DELIVERIES = Table(
    "counting_deliveries",
    "feed string, file_name string, received_at timestamp_ntz, delivery_id bigint, month date",
    fold=lambda _, df: latest_per_key(df, FILE_KEY_COLUMNS, VERSION_COLUMNS),
)
DELIVERY_TOTALS = Table(
    "delivery_totals",
    f"delivery_id bigint, {TOTALS.schema}, month date",
    partition="month",
    few_partitions=True,
)


def materialize_validated_lines(validated: DataFrame) -> DataFrame:
    """Materialize validated lines to avoid reparsing, keeping the raw text only for rejected ones."""
    rejected_line = when(~is_accepted(), col("line"))
    unused_columns = ("file_name", "received_at", "date_text", "amount_text")
    return materialize(
        validated.withColumn("line", rejected_line).drop(*unused_columns)
    )


def quarantine_rejected_lines(lines: DataFrame, store: Store) -> None:
    """Append lines rejected by the totals report to `QUARANTINE`, skipping those already present."""
    with scratch_scope(store.spark):
        rejected = select_rejected_lines(parse_and_validate_lines(lines, DOUBLE))
        store.commit(Append(QUARANTINE, not_yet_in(store, QUARANTINE, rejected)))


def load_sales(lines: DataFrame, store: Store) -> None:
    """Load new deliveries into `SALES` by month, sending rejected lines to `QUARANTINE` with a reason."""
    with scratch_scope(store.spark):
        new_lines = not_yet_in(store, LOADED_DELIVERIES, lines)
        validated = materialize_validated_lines(
            validate_sale_dates(parse_and_validate_lines(new_lines, MONEY_TYPE))
        )
        sales = validated.filter(is_accepted()).withColumn(
            "sale_month", trunc("sale_date", "month")
        )
        store.commit(
            Append(SALES, sales),
            Append(QUARANTINE, select_rejected_lines(validated)),
            Append(LOADED_DELIVERIES, validated.select("delivery_id").distinct()),
        )


def compute_delivery_totals(lines: DataFrame) -> DataFrame:
    """Aggregate sales per delivery, shop and category.

    Rejected lines are grouped into one row with a null shop, so a delivery with no valid sales
    still appears and can supersede an earlier one.
    """
    key_columns = [when(is_accepted(), col(name)).alias(name) for name in TOTALS.keys]
    return (
        parse_and_validate_lines(lines, MONEY_TYPE)
        .groupBy(*FILE_KEY_COLUMNS, *VERSION_COLUMNS, *key_columns)
        .agg(count("amount").alias("n_sales"), F.sum("amount").alias("total"))
        .withColumn("month", trunc(col("received_at").cast("date"), "month"))
    )


def merge_delivery_totals(batch: DataFrame, store: Store) -> None:
    """Merge `compute_delivery_totals` output into `TOTALS`, using only each file's latest delivery.

    When the batch contains a newer delivery of a file, its totals are added and those of the
    superseded delivery are retracted. Only the month partitions of superseded deliveries are read.
    Batches may arrive out of order.
    """
    current_versions = store.read(LATEST_DELIVERIES).select(
        *FILE_KEY_COLUMNS, struct(*VERSION_COLUMNS, "month").alias("old")
    )
    is_newer = col("old").isNull() | (struct(*VERSION_COLUMNS, "month") > col("old"))
    incoming_versions = latest_per_key(
        batch.select(LATEST_DELIVERIES.columns), FILE_KEY_COLUMNS, VERSION_COLUMNS
    )
    new_versions = materialize(
        incoming_versions.join(current_versions, FILE_KEY_COLUMNS, "left").filter(
            is_newer
        )
    )
    superseded_versions = new_versions.select("old.*").dropna()

    additions = batch.join(new_versions, "delivery_id", "left_semi").select(
        DELIVERY_TOTALS.columns
    )
    retractions = (
        store.read(DELIVERY_TOTALS, partitions_of(superseded_versions, "month"))
        .join(superseded_versions, "delivery_id", "left_semi")
        .withColumns({name: -col(name) for name in ("n_sales", "total")})
    )
    store.commit(
        Append(TOTALS, add_up(TOTALS, additions.unionByName(retractions))),
        Append(DELIVERY_TOTALS, additions),
        Append(LATEST_DELIVERIES, new_versions),
    )


def update_totals_by_month(lines: DataFrame, store: Store) -> None:
    """Merge unprocessed deliveries into `TOTALS`, with one commit per month of `received_at`.

    The lines are parsed only once. An interrupted run resumes from the first uncommitted month.
    """
    with scratch_scope(store.spark):
        unprocessed = filter_new_or_updated(
            compute_delivery_totals(lines),
            store.read(LATEST_DELIVERIES),
            FILE_KEY_COLUMNS,
            VERSION_COLUMNS,
        )
        pending = materialize(unprocessed, partition_by="month")
        for month_start in sorted(partitions_of(pending, "month")):
            merge_delivery_totals(pending.filter(col("month") == month_start), store)
