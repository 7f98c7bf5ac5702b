"""Test that streaming jobs neither lose nor duplicate data across restarts."""

from __future__ import annotations

import itertools
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.cli import main
from tallyhouse.plans.sales.loading import QUARANTINE, TOTALS, load_sales
from tallyhouse.plans.text.stored_index import read_index
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.storage.store import Store
from tallyhouse.streaming import events, sales, text
from tallyhouse.streaming.replay import replay
from tallyhouse.streaming.runner import (
    run_available_now,
    commit_each_batch,
    read_parquet_stream,
)
from tests.awkward_rows import START_TIME, make_event_xml
from tests.support import assert_same_rows, get_final_plan, to_tuples

START_HOUR = START_TIME.replace(minute=0)


def at_minute(minutes: float):
    return START_HOUR + timedelta(minutes=minutes)


def make_message(
    message_id: int,
    event_minute: float,
    arrival_minute: float,
    code: str = "1",
    **fields,
) -> tuple:
    return (
        message_id,
        "h",
        at_minute(arrival_minute),
        make_event_xml(at_minute(event_minute), code, **fields),
    )


@pytest.fixture
def stream(spark, write_table, tmp_path):
    """Return a factory for runners that write input rows, restart a job and run it to completion."""
    input_dir = tmp_path / "inbox"
    file_ids = itertools.count()
    input_dir.mkdir()

    def make_runner(job, table_name: str, *lookups):
        def run_job(*rows: tuple) -> Store:
            if rows:
                write_table(rows, table_name, input_dir / f"{next(file_ids)}.parquet")
            store = Store(spark, f"{tmp_path}/store")
            stream_df = read_parquet_stream(spark, str(input_dir), SCHEMAS[table_name])
            run_available_now(spark, job(stream_df, store, *lookups))
            return store

        return run_job

    return make_runner


@pytest.fixture(params=["before", "after"])
def crash(request, monkeypatch):
    """Return a function that runs a job on rows and fails it just before or after the commit."""
    original_commit = Store.commit

    def failing_commit(self, *changes, batch):
        if request.param == "after":
            original_commit(self, *changes, batch=batch)
        raise RuntimeError("power cut")

    def run_and_crash(run_job, *rows: tuple) -> None:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Store, "commit", failing_commit)
            run_job(*rows)

    return run_and_crash


def test_sales_totals_recover_from_crash(stream, crash):
    run_job = stream(sales.keep_sales_totals, "shop_feed_lines")
    crash(
        run_job,
        (1, "f", "a", START_TIME, 1, "d\ts\ttea\t1"),
        (1, "f", "a", START_TIME, 2, "junk"),
    )
    store = run_job((2, "f", "a", START_TIME, 1, "d\tS\tTea\t2"))
    assert to_tuples(store.read(TOTALS)) == [("s", "tea", 2, 3)]
    assert to_tuples(store.read(QUARANTINE)) == [(1, 2, "f", "junk", "BAD_LINE")]


def test_window_counts_recover_from_crash_and_ignore_duplicates(stream, crash):
    run_job = stream(events.keep_window_counts, "forwarded_events")
    crash(run_job, make_message(1, 10, 11), make_message(2, 10, 12))
    store = run_job(make_message(3, 10, 900), make_message(4, 29, 9000))
    counts_df = store.read(events.WINDOW_COUNTS).drop("week")
    assert_same_rows(counts_df, [(at_minute(-30), "1", 2), (at_minute(0), "1", 2)])


def test_word_counts_recover_from_crash_and_write_incrementally(stream, crash):
    run_job = stream(text.keep_word_counts, "text_lines")
    crash(run_job, ("x", "a", 1, " ".join(f"w{n}" for n in range(100_000))))
    initial_size = run_job().root.size()
    store = run_job(("x", "a", 2, " ".join(f"w{n}" for n in range(0, 100_000, 500))))
    assert store.root.size() - initial_size < initial_size / 20
    assert_same_rows(
        store.read(text.WORD_COUNTS).groupBy("n").count(), [(1, 99_800), (2, 200)]
    )


def test_alert_deduplication_reads_only_matching_revision_ranges(
    stream, table, monkeypatch
):
    lookups = table([], "stop_list"), table([(1, "cat")], "saved_searches")
    run_job = stream(text.raise_search_alerts, "text_revisions", *lookups)
    old_revision, recent_revision = (
        (revision_id, "x", "a", START_TIME, "cat") for revision_id in (1, 2**40)
    )
    run_job(old_revision, recent_revision)
    original_read, alerts_read = Store.read, []

    def spy_read(*args):
        alerts_read.extend(original_read(*args).collect())
        return original_read(*args)

    with monkeypatch.context() as patch:
        patch.setattr(Store, "read", spy_read)
        store = run_job(recent_revision)
    assert [row.revision_id for row in alerts_read] == [2**40]
    assert store.read(text.ALERTS).count() == 2


@pytest.mark.parametrize(
    ("job", "result", "n_rows"),
    [
        (events.keep_window_counts, events.WINDOW_COUNTS, 8),
        (events.keep_host_activity, events.ACTIVITY_SPANS, 2),
        (events.route_late_events, events.HOURLY_COUNTS, 2),
        (events.pair_logons, events.LOGON_PAIRS, 2),
    ],
)
def test_event_jobs_handle_min_and_max_timestamps(stream, job, result, n_rows):
    run_job = stream(job, "forwarded_events")
    message_ids = itertools.count()
    timestamps = ["0001-01-01T00:00:00.000000Z", "9999-12-31T23:59:59.999999Z"]
    for code in ("4624", "4634"):
        payloads = (
            make_event_xml(timestamp, code, TargetLogonId="0x1")
            for timestamp in timestamps
        )
        store = run_job(
            *((next(message_ids), "h", START_TIME, xml) for xml in payloads)
        )
    assert store.read(result).count() == n_rows


def test_sales_lines_are_not_reparsed_for_each_output(stream, monkeypatch, table):
    original_commit, plans = Store.commit, []

    def spy_commit(self, *changes, **options):
        plans.extend(get_final_plan(change.rows) for change in changes)
        original_commit(self, *changes, **options)

    monkeypatch.setattr(Store, "commit", spy_commit)
    line = (1, "f", "a", START_TIME, 1, "01/01/2024\ts\ttea\t1")
    store = stream(sales.keep_sales_totals, "shop_feed_lines")(line)
    load_sales(table([line], "shop_feed_lines"), store)
    assert len(plans) == 5 and not any("split(" in plan for plan in plans)


def test_missing_checkpoint_raises_instead_of_skipping_input(spark, stream, tmp_path):
    Store(spark, f"{tmp_path}/store").commit(batch=5)
    run_job = stream(sales.keep_sales_totals, "shop_feed_lines")
    with pytest.raises(StreamingQueryException, match="older than the tables"):
        run_job((1, "f", "a", START_TIME, 1, "d\ts\ttea\t1"))


def test_max_delay_drops_only_events_behind_watermark(stream):
    run_job = stream(
        partial(events.route_late_events, max_delay="1 day"), "forwarded_events"
    )
    run_job(make_message(1, 6000, 6000))
    store = run_job(
        make_message(2, 0, 6001),
        make_message(3, 5400, 6001),
        make_message(4, 6000, 6001),
    )
    assert_same_rows(
        store.read(events.HOURLY_COUNTS),
        [(at_minute(5400), 0, 1), (at_minute(6000), 1, 0)],
    )


def test_logons_are_paired_within_max_delay(stream):
    run_job = stream(partial(events.pair_logons, max_delay="1 day"), "forwarded_events")
    # The watermark tracks the slower side of the join, so a recent logoff is needed to advance it.
    unrelated_logoff = make_message(9, 6000, 6000, "4634", TargetLogonId="0x9")
    run_job(
        unrelated_logoff,
        *(make_message(n, n, n, "4624", TargetLogonId="0x1") for n in (0, 6000)),
    )
    store = run_job(
        *(make_message(n, n, 6001, "4634", TargetLogonId="0x1") for n in (1, 6001))
    )
    assert to_tuples(store.read(events.LOGON_PAIRS)) == [
        ("h", "0x1", at_minute(6000), at_minute(6001))
    ]


def test_late_event_merges_two_activity_spans(stream):
    run_job = stream(events.keep_host_activity, "forwarded_events")
    assert (
        run_job(make_message(1, 0, 0), make_message(2, 60, 60))
        .read(events.ACTIVITY_SPANS)
        .count()
        == 2
    )
    store = run_job(make_message(3, 30, 5000), make_message(4, 60, 5000))
    assert to_tuples(store.read(events.ACTIVITY_SPANS).drop("week")) == [
        ("h", at_minute(0), at_minute(60), 3)
    ]


def test_span_extends_into_next_week_without_rewriting_old_partitions(stream):
    run_job = stream(events.keep_host_activity, "forwarded_events")
    weeks_earlier = -50_000
    sunday_night = 1370
    monday = 1390
    store = run_job(make_message(1, weeks_earlier, 0), make_message(2, sunday_night, 0))
    old_week_file, _ = sorted(store.read(events.ACTIVITY_SPANS).inputFiles())

    spans_df = run_job(make_message(3, monday, 0)).read(events.ACTIVITY_SPANS)
    expected = [
        ("h", at_minute(weeks_earlier), at_minute(weeks_earlier), 1),
        ("h", at_minute(sunday_night), at_minute(monday), 2),
    ]
    assert_same_rows(spans_df.drop("week"), expected)
    assert old_week_file in spans_df.inputFiles()


def test_late_events_are_routed_to_side_table_once(stream):
    run_job = stream(events.route_late_events, "forwarded_events")
    run_job(make_message(1, 5, 125), make_message(2, 5, 119.9), make_message(3, 6, 120))
    store = run_job(make_message(4, 5, 300), make_message(5, 6, 300))
    assert to_tuples(store.read(events.HOURLY_COUNTS)) == [(START_HOUR, 1, 1)]
    assert to_tuples(store.read(events.LATE_EVENTS)) == [
        (3, "h", at_minute(6), "1", at_minute(120))
    ]


def test_buffered_logoff_is_paired_with_logon_after_restart(stream):
    run_job = stream(events.pair_logons, "forwarded_events")
    logoffs = [
        make_message(n, 1440 + n, 0, "4634", TargetLogonId="0x1") for n in (0, 1)
    ]
    assert run_job(*logoffs).read(events.LOGON_PAIRS).isEmpty()
    store = run_job(make_message(2, 0, 9000, "4624", TargetLogonId="0x1"), *logoffs)
    assert to_tuples(store.read(events.LOGON_PAIRS)) == [
        ("h", "0x1", at_minute(0), at_minute(1440))
    ]


def test_stale_revision_does_not_restore_deleted_file(stream, table):
    run_job = stream(text.keep_index, "text_revisions", table([], "stop_list"))
    run_job((2, "x", "a", at_minute(2), None), (3, "y", "a", at_minute(0), "old"))
    store = run_job(
        (1, "x", "a", at_minute(1), "ghost"), (4, "y", "a", at_minute(0), "new\rnew")
    )
    assert to_tuples(read_index(store)) == [("new", "a", 2)]


def test_duplicate_revision_alerts_once(stream, table):
    lookups = table([(1, "the")], "stop_list"), table(
        [(7, "The cat dog")], "saved_searches"
    )
    run_job = stream(text.raise_search_alerts, "text_revisions", *lookups)
    revision = (1, "x", "a", START_TIME, "dog\ncat")
    run_job(revision, revision)
    store = run_job(revision, (2, "x", "a", START_TIME, "cat"))
    assert to_tuples(store.read(text.ALERTS).drop("revision_range")) == [(1, 7, "a")]


def test_replay_emits_each_row_once_in_ascending_batches(spark, table, tmp_path):
    # Batch boundaries are estimated as doubles, which cannot represent the largest value exactly.
    numbers, batches = [*range(8), 2**53 + 1], []

    def record_batch(batch_df) -> list:
        batches.append(sorted(row.n for row in batch_df.collect()))
        return []

    store = Store(spark, str(tmp_path))
    df = table([(number,) for number in reversed(numbers)], "n bigint")
    replay(df, "n", lambda stream_df: commit_each_batch(stream_df, store, record_batch))
    assert batches == [numbers[:3], numbers[3:6], numbers[6:]]


def test_word_counts_resume_across_cli_runs(spark, write_table, tmp_path):
    (tmp_path / "inbox").mkdir()
    for number, line in enumerate(["a b", "B!"]):
        write_table(
            [("x", "f", number, line)],
            "text_lines",
            tmp_path / f"inbox/{number}.parquet",
        )
        assert (
            main(["stream", "word-counts", f"{tmp_path}/inbox", f"{tmp_path}/store"])
            == 0
        )
    assert_same_rows(
        Store(spark, f"{tmp_path}/store").read(text.WORD_COUNTS), [("A", 1), ("B", 2)]
    )
