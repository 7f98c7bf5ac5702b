"""Stored tables end up the same however their input is batched, ordered or repeated."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tallyhouse.cli import main
from tallyhouse.plain_sql import load_sql
from tallyhouse.plans.logs import archive, retention
from tallyhouse.plans.logs import loading as event_loading
from tallyhouse.plans.logs.queries import event_load_table, log_archive_merge
from tallyhouse.plans.sales import loading
from tallyhouse.plans.sales.queries import sales_load_table, sales_rejected_lines
from tallyhouse.plans.text import stored_index
from tallyhouse.plans.text.queries import index_apply_revisions, index_merge_shelves
from tallyhouse.plans.users import changes
from tallyhouse.plans.users.queries import users_apply_changes
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.text import scan_stop_list
from tallyhouse.storage.store import Store
from tests.awkward_rows import START_TIME, make_event_xml
from tests.support import assert_matches_sql, assert_same_rows, run_named_sql, to_tuples


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path))


@pytest.fixture
def read(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def finish_with(spark, awkward_dir, tmp_path):
    """Run a query over all rows on the test's store, check its result, and reopen the store."""

    def finish(query) -> Store:
        result = query(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(result, load_sql(query.__name__), awkward_dir)
        return Store(spark, str(tmp_path))

    return finish


def sample_half_by_hash(rows: DataFrame, key: str) -> DataFrame:
    return rows.filter(xxhash64(key) > 0)


def test_every_sales_line_is_stored_or_quarantined_once(
    store, read, finish_with, tmp_path
):
    lines = read("shop_feed_lines")
    loading.load_sales(sample_half_by_hash(lines, "delivery_id"), store)
    store = finish_with(sales_load_table)

    key = ["delivery_id", "line_no"]
    placed = [
        store.read(table).select(key) for table in (loading.SALES, loading.QUARANTINE)
    ]
    assert_same_rows(placed[0].union(placed[1]), lines.select(key))
    reasons = {row.reason for row in store.read(loading.QUARANTINE).collect()}
    assert reasons == {"BAD_LINE", "MAP_EXCEPTION", "BAD_DATE"}
    assert (tmp_path / "sales/sale_month=2024-01-01").is_dir()


def test_rejected_lines_are_quarantined_once(store, read, finish_with):
    loading.quarantine_rejected_lines(
        sample_half_by_hash(read("shop_feed_lines"), "line_no"), store
    )
    finish_with(sales_rejected_lines)


def test_a_resent_file_takes_back_its_earlier_sales(store, table):
    def deliver(delivery_id: int, day: int, *lines: str) -> list[tuple]:
        rows = [
            (delivery_id, "f", "a", datetime(2024, 1, day), *each)
            for each in enumerate(lines)
        ]
        batch = loading.compute_delivery_totals(table(rows, "shop_feed_lines"))
        loading.merge_delivery_totals(batch, store)
        return sorted(to_tuples(store.read(loading.TOTALS)))

    assert len(deliver(1, 10, "d\ts\ttea\t1", "d\ts\tjam\t2")) == 2
    corrected = [("s", "tea", 2, 6)]
    assert deliver(2, 20, "d\ts\ttea\t3", "d\ts\ttea\t3") == corrected
    assert deliver(2, 20, "d\ts\ttea\t3", "d\ts\ttea\t3") == corrected
    assert deliver(3, 15, "d\ts\tlate\t9") == corrected
    assert deliver(4, 20, "no sale") == []


def test_stopped_totals_go_on_with_the_unfinished_month(
    spark, store, table, monkeypatch
):
    rows = [(n, "f", str(n), datetime(2024, n, 1), 1, "d\ts\ttea\t1") for n in (1, 2)]
    lines = table(rows, "shop_feed_lines")
    commit = Store.commit
    commits = []

    def stop_at_second_commit(self, *table_changes):
        commits.append(table_changes)
        if len(commits) == 2:
            raise KeyboardInterrupt
        commit(self, *table_changes)

    monkeypatch.setattr(Store, "commit", stop_at_second_commit)
    with pytest.raises(KeyboardInterrupt):
        loading.update_totals_by_month(lines, store)
    resumed = Store(spark, str(store.root))
    loading.update_totals_by_month(lines, resumed)
    assert len(commits) == 3
    assert to_tuples(resumed.read(loading.TOTALS)) == [("s", "tea", 2, 2)]


def test_revisions_may_come_twice_and_out_of_order(store, read, finish_with):
    stop_list = read("stop_list")
    stored_index.build_index(read("text_lines"), stop_list, store)
    stored_index.apply_revisions(
        sample_half_by_hash(read("text_revisions"), "revision_id"), stop_list, store
    )
    store = finish_with(index_apply_revisions)

    before = to_tuples(stored_index.read_index(store))
    stored_index.apply_revisions(
        sample_half_by_hash(read("text_revisions"), "revision_id"), stop_list, store
    )
    assert_same_rows(stored_index.read_index(store), before)


def sales_history(spark, store, first: int, count: int) -> None:
    lines = spark.range(first, first + count).selectExpr(
        "id div 100 AS delivery_id",
        "'f' AS feed",
        "string(id div 100 % 400) AS file_name",
        "timestamp_ntz '2024-01-01' AS received_at",
        "concat('d\t', md5(string(id)), '\ttea\t1') AS line",
    )
    loading.update_totals_by_month(lines, store)


def revision_history(spark, store, first: int, count: int) -> None:
    revisions = spark.range(first, first + count).selectExpr(
        "id AS revision_id",
        "'x' AS folder",
        "string(id * 199 % 40000) AS file_name",
        "timestamp_ntz '2024-01-01' AS changed_at",
        "md5(string(id)) AS file_text",
    )
    stored_index.apply_revisions(revisions, scan_stop_list(spark, None), store)


def log_history(spark, store, first: int, count: int) -> None:
    record = "<Event><Channel>c</Channel><EventRecordID>%d</EventRecordID>%s</Event>"
    files = spark.range(first, first + count).selectExpr(
        "id AS file_id",
        "string(id % 200) AS host",
        "timestamp_ntz '2024-01-01' AS collected_at",
        f"format_string('{record}', id % 40000, md5(string(id))) AS file_text",
    )
    archive.merge_log_files(files, store)


@pytest.mark.parametrize("update", [sales_history, revision_history, log_history])
def test_a_small_batch_over_many_keys_writes_few_bytes(spark, store, update):
    update(spark, store, 0, 40_000)
    history = store.root.size()
    update(spark, store, 40_000, 200)
    assert 0 < store.root.size() - history < history / 20


def test_each_shelf_gets_an_index_of_its_own(finish_with, tmp_path):
    store = finish_with(index_merge_shelves)
    shelves = store.read(stored_index.SHELF_INDEXES).select("shelf").distinct().count()
    assert len(list(tmp_path.glob("shelf_indexes/shelf_label=*"))) == shelves == 5


def test_log_files_are_archived_once(store, read, finish_with, awkward_dir):
    archive.merge_log_files(
        sample_half_by_hash(read("event_log_files"), "file_id"), store
    )
    store = finish_with(log_archive_merge)
    archive.merge_log_files(read("event_log_files"), store)

    copies = store.read(archive.ARCHIVE).agg(F.sum("copies")).first()[0]
    set_aside = store.read(archive.UNIDENTIFIED_RECORDS).count()
    assert set_aside and copies + set_aside == len(
        run_named_sql("log_records", awkward_dir)
    )


def test_messages_are_loaded_once(store, read, finish_with):
    messages = read("forwarded_events")
    event_loading.load_events(sample_half_by_hash(messages, "message_id"), store)
    store = finish_with(event_load_table)

    loaded = store.read(event_loading.EVENTS).agg(F.sum("messages")).first()[0]
    set_aside = store.read(event_loading.UNREADABLE_MESSAGES).count()
    assert set_aside and loaded + set_aside == messages.distinct().count()


def test_events_are_stored_by_day_with_their_fields(store, table, tmp_path):
    xml = make_event_xml(START_TIME, "4634", TargetUserName="al", TargetLogonId="-")
    messages = table([(1, "h", datetime(2024, 4, 1), xml)], "forwarded_events")
    event_loading.load_events(messages, store)
    fields = store.read(event_loading.EVENTS).first().fields
    assert fields == {"TargetUserName": "al", "TargetLogonId": None}
    assert (tmp_path / f"events/event_date={START_TIME.date()}").is_dir()


def test_ageing_counts_old_events_once_and_leaves_later_days_alone(
    spark, store, table, capsys
):
    events = [(7, "1"), (7, "1"), (7, None), (7, "1102"), (8, "1")]
    texts = (make_event_xml(datetime(2024, 3, day), code) for day, code in events)
    messages = table(
        [(n, "h", START_TIME, xml) for n, xml in enumerate(texts)], "forwarded_events"
    )
    retention.store_raw_events(messages, store)
    recent_files = store.read(retention.RAW_EVENTS, ["2024-03-08"]).inputFiles()
    for cutoff in ("2024-03-08", "2024-03-08", "2024-03-01"):
        assert main(["age-events", str(store.root), cutoff]) == 0
        assert "event_date=2024-03-07" in capsys.readouterr().out

    aged = Store(spark, str(store.root))
    assert aged.commits == 2
    assert aged.read(retention.RAW_EVENTS, ["2024-03-08"]).inputFiles() == recent_files
    assert_same_rows(
        retention.retained_counts(aged).select(
            F.day("event_date"), "code", "kept", "summarized"
        ),
        [(7, "1", 0, 1), (7, None, 0, 1), (7, "1102", 1, 0), (8, "1", 1, 0)],
    )


def test_user_changes_may_come_twice_and_out_of_order(read, finish_with):
    store = finish_with(users_apply_changes)
    before = to_tuples(store.read(changes.USERS))
    changes.apply_changes(sample_half_by_hash(read("user_changes"), "change_id"), store)
    assert_same_rows(store.read(changes.USERS), before)


def test_the_last_user_of_a_year_can_leave_it(store, table):
    changes.store_users(table([(1, "al", date(2011, 5, 5))], "user_accounts"), store)
    changes.apply_changes(
        table([(1, 1, START_TIME, False, "al", None)], "user_changes"), store
    )
    assert to_tuples(store.read(changes.USERS, [2011])) == []
    assert to_tuples(store.read(changes.USERS, [None])) == [(1, "al", None, None)]
