"""Frequent itemset mining and next-event prediction over event codes."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.functions.times import hour_start
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.operators.ordered import row_number, with_window_measures
from tallyhouse.operators.ranking import argmax
from tallyhouse.plans.logs.events import extract_event_fields, deduplicate_events
from tallyhouse.storage.scratch import materialize


def find_frequent_code_sets(
    messages: DataFrame, support_divisor: int = 100, min_baskets: int = 3
) -> DataFrame:
    """Find the sets of event codes with a support of at least 1 / `support_divisor`.

    A basket holds the codes of one host in one hour, and a set must occur in at least `min_baskets`
    baskets. Infrequent codes cannot be part of a frequent itemset and are filtered out first, which
    bounds the basket size by the number of frequent codes.
    """
    basket = struct("host", hour_start("event_time").alias("hour")).alias("basket")
    items = materialize(
        extract_event_fields(messages).select(basket, "code").dropna().distinct()
    )
    min_count = max(
        min_baskets,
        math.ceil(items.select("basket").distinct().count() / support_divisor),
    )
    frequent_codes = items.groupBy("code").count().filter(col("count") >= min_count)
    baskets = materialize(
        join_aggregate(items, frequent_codes, ["code"], "left_semi")
        .groupBy("basket")
        .agg(collect_list("code").alias("items"))
    )
    # FPGrowth rounds its count threshold up, so subtract 0.5 to allow for floating-point error.
    min_support = (min_count - 0.5) / max(baskets.count(), min_count)
    num_partitions = messages.sparkSession.sparkContext.defaultParallelism
    model = FPGrowth(minSupport=min_support, numPartitions=num_partitions).fit(baskets)
    return model.freqItemsets.select(
        array_join(sort_array("items"), "|").alias("codes"),
        size("items").alias("n_codes"),
        col("freq").alias("baskets"),
    )


def _with_code_history(events: DataFrame, depth: int) -> DataFrame:
    """Add each event's `position` per host and its `history` of preceding codes, latest first."""
    numbered = with_window_measures(
        events, ["host"], ["event_time", "code"], position=row_number()
    )
    # Explode each event to its own position and the next `depth`, so a group has <= depth + 1 rows.
    is_current = col("lag") == 0
    history = sort_array(
        collect_list(when(~is_current, struct("lag", "code")))
    ).getField("code")
    return (
        numbered.withColumn("lag", explode(sequence(lit(0), lit(depth))))
        .groupBy("host", (col("position") + col("lag")).alias("position"))
        .agg(
            *(
                F.max(when(is_current, col(name))).alias(name)
                for name in ("event_time", "code")
            ),
            history.alias("history"),
        )
        .dropna(subset="code")
    )


def _explode_backoff_contexts(history: str) -> Column:
    """Explode a history array into one row per prefix, including the empty prefix."""
    lengths = sequence(lit(0), size(history))
    return explode(transform(lengths, lambda length: F.slice(history, 1, length)))


def predict_next_codes(
    messages: DataFrame, first_day: date, depth: int = 2, min_observations: int = 5
) -> DataFrame:
    """Predict each event's code from `first_day` onward, training only on earlier events.

    The model is a Markov chain with backoff: it predicts the most frequent successor of the longest
    context, of up to `depth` codes, that occurs at least `min_observations` times in training.
    """
    events = deduplicate_events(
        extract_event_fields(messages).dropna(subset="code"), "code"
    )
    transitions = materialize(_with_code_history(events, depth))
    is_training = col("event_time").cast("date") < first_day
    model = (
        transitions.filter(is_training)
        .withColumn("context", _explode_backoff_contexts("history"))
        .groupBy("context", "code")
        .agg(count("*").alias("n"))
        .groupBy("context")
        .agg(argmax("code", "n").alias("predicted"), F.sum("n").alias("evidence"))
        .filter((col("evidence") >= min_observations) | (size("context") == 0))
    )
    test_events = transitions.filter(~is_training & (col("position") > 1))
    predictions_by_history = (
        test_events.select("history")
        .distinct()
        .withColumn("context", _explode_backoff_contexts("history"))
        .join(model, "context")
        .groupBy("history")
        .agg(max_by("predicted", size("context")).alias("predicted"))
    )
    predictions = join_aggregate(
        test_events, predictions_by_history, ["history"], "left"
    )
    return predictions.select("host", "position", "code", "predicted")
