"""Streaming sales totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.numbers import MONEY_TYPE
from tallyhouse.plans.sales.loading import (
    QUARANTINE,
    TOTALS,
    materialize_validated_lines,
)
from tallyhouse.plans.sales.parsing import is_accepted, parse_and_validate_lines
from tallyhouse.plans.sales.totals import select_rejected_lines
from tallyhouse.storage.store import Append, Change, Store
from tallyhouse.streaming.runner import commit_each_batch


def keep_sales_totals(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Add valid sales to `TOTALS`, exact to the cent, and append rejected lines to `QUARANTINE`."""

    def build_changes(batch_df: DataFrame) -> list[Change]:
        validated_df = materialize_validated_lines(batch_df)
        grouped_sales = validated_df.filter(is_accepted()).groupBy(*TOTALS.keys)
        totals_df = grouped_sales.agg(
            count("*").alias("n_sales"), F.sum("amount").alias("total")
        )
        return [
            Append(TOTALS, totals_df),
            Append(QUARANTINE, select_rejected_lines(validated_df)),
        ]

    return commit_each_batch(
        parse_and_validate_lines(lines, MONEY_TYPE), store, build_changes
    )
