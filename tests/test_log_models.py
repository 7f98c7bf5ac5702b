"""Tests of forwarded-event estimates and models against brute-force results or held-out data."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import desc

from tallyhouse.plans.logs import queries
from tallyhouse.plans.logs.anomalies import score_host_days
from tallyhouse.plans.logs.patterns import predict_next_codes
from tests.awkward_rows import make_event_xml
from tests.support import assert_same_rows, run_named_sql


def test_next_code_model_beats_majority_class_baseline(spark, data_dir):
    events = run_named_sql("host_events", data_dir).dropna(subset="code")
    events = events.sort_values(["event_time", "code"])
    events["position"] = events.groupby("host").cumcount() + 1
    training = events[events.event_time < "2024-03-14"]
    holdout = events[(events.event_time >= "2024-03-14") & (events.position > 1)]

    predictions = queries.next_event_model(spark, data_dir).toPandas()
    keys = [
        pdf[["host", "position", "code"]].itertuples(index=False)
        for pdf in (predictions, holdout)
    ]
    assert_same_rows(*keys)
    assert set(predictions.predicted) <= set(training.code)
    baseline_accuracy = (holdout.code == training.code.mode()[0]).mean()
    assert (predictions.predicted == predictions.code).mean() >= baseline_accuracy + 0.1


def test_next_code_model_trains_only_on_days_before_cutoff(table):
    sequence = [(1, code) for code in "ab" * 10] + [(2, code) for code in "az" * 20]
    times = [
        datetime(2024, 3, day, 0, minute) for minute, (day, _) in enumerate(sequence)
    ]
    rows = [
        (n, "h", time, make_event_xml(time, sequence[n][1]))
        for n, time in enumerate(times)
    ]
    messages_df = table(
        [*rows, rows[-1], (99, "h", times[0], None)], "forwarded_events"
    )
    predictions_df = predict_next_codes(messages_df, date(2024, 3, 2))
    assert predictions_df.count() == 40
    assert {row.predicted for row in predictions_df.where("code = 'z'").collect()} == {
        "b"
    }


def test_overnight_failed_logons_get_highest_anomaly_score(table):
    # Synthetic data: office-hours activity on five hosts, plus one attack.
    rng = random.Random(4)
    events = [
        (
            host,
            datetime(2024, 3, day, rng.randrange(9, 17)),
            rng.choice(["4624", "4634"]),
            host,
        )
        for host in "abcde"
        for day in range(1, 11)
        for _ in range(30)
    ]
    events += [("c", datetime(2024, 3, 7, 3), "4625", "intruder")] * 25
    rows = [
        (
            event_id,
            host,
            time,
            make_event_xml(time, code, event_id, TargetUserName=account),
        )
        for event_id, (host, time, code, account) in enumerate(events)
    ]
    scores_df = score_host_days(table(rows, "forwarded_events"))
    first, second = scores_df.orderBy(desc("score")).take(2)
    assert (first.host, first.day, first.events) == ("c", date(2024, 3, 7), 55)
    assert first.reason in ("code=4625", "hour=3", "account=intruder")
    assert first.score > 2 * second.score


def test_every_host_day_is_scored(spark, any_dir):
    events = run_named_sql("host_events", any_dir)
    expected = events.groupby(["host", events.event_time.dt.date]).size()
    scores_df = queries.host_anomaly_scores(spark, any_dir).dropna()
    assert_same_rows(
        scores_df.select("host", "day", "events"),
        [(*k, n) for k, n in expected.items()],
    )
