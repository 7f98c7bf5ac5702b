"""Aggregate end-of-day category totals from kiosks, deduplicating summaries by `summary_id`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tallyhouse.operators.maps import with_canonical_map_key, merge_sum_maps
from tallyhouse.operators.ordered import row_number, with_window_measures


def merge_shop_totals(summaries: DataFrame) -> DataFrame:
    """Deduplicate the summaries and sum them into one `totals` map per shop."""
    return merge_sum_maps(summaries.dropDuplicates(["summary_id"]), "shop", "totals")


def group_identical_summaries(summaries: DataFrame) -> DataFrame:
    """Group summaries with identical totals and number the groups in `map_text` order."""
    keyed_summaries = with_canonical_map_key(
        summaries.filter(col("totals").isNotNull()), "totals", "map_text"
    )
    groups = keyed_summaries.groupBy("map_text").agg(
        count_distinct("summary_id").alias("summaries"),
        F.min("summary_id").alias("first_id"),
    )
    return with_window_measures(groups, [], ["map_text"], position=row_number())
