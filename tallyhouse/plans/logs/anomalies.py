"""Daily anomaly scores for each host, using the host's other days as the baseline.

Each day is described by three distributions, or *facets*: event code, hour of day and account. Each
facet is compared with the host's other days using Kullback-Leibler divergence. For hosts with
little history, the baseline is dominated by a fleet-wide prior.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    hour,
    log,
    lower,
    max_by,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.operators.joins import join_aggregate
from tallyhouse.plans.logs.events import (
    extract_event_fields,
    deduplicate_events,
    event_field,
    target_account,
)
from tallyhouse.storage.scratch import materialize

FACETS = ["code", "hour", "account"]

# Weight of the fleet-wide prior, as a pseudocount of host events. It also damps the divergence of
# low-volume days, since small samples are noisy: a day with this many events has it halved.
_PRIOR_EVENTS = 20


def _count_facet_values(messages: DataFrame) -> DataFrame:
    """Count events (`n`) per host, day, `facet` and `value`; null values become empty strings."""
    account = coalesce(target_account(), lower(event_field("SubjectUserName")))
    events = deduplicate_events(
        extract_event_fields(messages, account=account), "code", "account"
    )
    event_time = col("event_time")
    return (
        events.withColumns(
            {"day": event_time.cast("date"), "hour": hour(event_time).cast("string")}
        )
        .unpivot(["host", "day"], FACETS, "facet", "value")
        .fillna({"value": ""})
        .groupBy("host", "day", "facet", "value")
        .agg(count("*").alias("n"))
    )


def _compute_divergences(facet_counts: DataFrame) -> DataFrame:
    """Compute the `divergence` and its top contributing value per host, day and facet."""
    n, events = col("n"), col("events")
    # Every event is counted once per facet.
    total_events = facet_counts.agg(F.sum(n) / len(FACETS)).scalar()
    fleet_counts = facet_counts.groupBy("facet", "value").agg(
        F.sum(n).alias("in_fleet")
    )
    daily_counts = (
        facet_counts.filter(col("facet") == FACETS[0])
        .groupBy("host", "day")
        .agg(F.sum(n).alias("events"))
        .withColumn(
            "other_events", F.sum(events).over(Window.partitionBy("host")) - events
        )
    )
    other_days_count = F.sum(n).over(Window.partitionBy("host", "facet", "value")) - n
    prior = _PRIOR_EVENTS * col("in_fleet") / total_events
    expected = (col("on_other_days") + prior) / (col("other_events") + _PRIOR_EVENTS)
    return (
        join_aggregate(
            join_aggregate(facet_counts, fleet_counts, ["facet", "value"]),
            daily_counts,
            ["host", "day"],
        )
        .withColumn("on_other_days", other_days_count)
        .withColumn("term", n / (events + _PRIOR_EVENTS) * log(n / events / expected))
        .groupBy("host", "day", "events", "facet")
        .agg(
            F.sum("term").alias("divergence"),
            max_by("value", struct("term", "value")).alias("value"),
        )
    )


def score_host_days(messages: DataFrame) -> DataFrame:
    """Return one row per host and day, with a score per facet and their maximum as `score`.

    A facet's score is the z-score of its divergence across all hosts and days. `reason` gives the
    facet and value responsible for `score`, such as `code=4625`.
    Window partitions hold one row per day, so high-volume hosts do not cause skew.
    """
    divergences = materialize(
        _compute_divergences(materialize(_count_facet_values(messages)))
    )
    facet_stats = divergences.groupBy("facet").agg(
        avg("divergence").alias("mean"), stddev_pop("divergence").alias("spread")
    )
    z_score = zeroifnull(try_divide(col("divergence") - col("mean"), "spread"))
    facet_scores = [
        F.max(when(col("facet") == name, z_score)).alias(f"{name}_score")
        for name in FACETS
    ]
    reason = max_by(concat_ws("=", "facet", "value"), struct(z_score, "facet"))
    return (
        divergences.join(broadcast(facet_stats), "facet")
        .groupBy("host", "day", "events")
        .agg(*facet_scores, F.max(z_score).alias("score"), reason.alias("reason"))
    )
