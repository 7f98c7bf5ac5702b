"""Query tests on small synthetic inputs with hand-computed results, covering boundary cases."""

from __future__ import annotations

import itertools
from datetime import date, datetime, timedelta
from math import log

import pytest

from tallyhouse.catalog import discover_queries
from tallyhouse.sources.tables import SCHEMAS
from tests.awkward_rows import make_event_xml
from tests.support import assert_same_rows, to_tuples

QUERIES = discover_queries()
NOON = datetime(2024, 3, 10, 12)
MINUTE, HOUR, DAY, TICK = 60, 3600, 86_400, 1e-6
JANUARY, FEBRUARY, MARCH, MAY = (date(2024, month, 1) for month in (1, 2, 3, 5))


@pytest.fixture
def run(spark, write_table, tmp_path):
    """Return a function that runs a query over the given rows, with all other tables empty."""

    def run_query(query_name: str, **tables: list[tuple]) -> list[tuple]:
        for table_name in SCHEMAS:
            write_table(
                tables.get(table_name, []),
                table_name,
                tmp_path / f"{table_name}.parquet",
            )
        return to_tuples(QUERIES[query_name](spark, str(tmp_path)))

    return run_query


def at_second(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_delivery(
    *lines: str, number: int = 1, file: str = "a", received: datetime = NOON
) -> list[tuple]:
    """Build the feed rows for one delivery, replacing spaces in each line with tabs."""
    numbered_lines = enumerate((line.replace(" ", "\t") for line in lines), 1)
    return [
        (number, "feed", file, received, line_no, line)
        for line_no, line in numbered_lines
    ]


_message_ids = itertools.count()


def make_event(
    seconds: float, code: str, host: str = "h", delay: float = 0, **fields: str
) -> tuple:
    message_id = next(_message_ids)
    return (
        message_id,
        host,
        at_second(seconds + delay),
        make_event_xml(at_second(seconds), code, message_id, **fields),
    )


def make_logon(
    seconds: float, logon_id: str, account: str = "al", **kwargs: str
) -> tuple:
    return make_event(
        seconds, "4624", TargetLogonId=logon_id, TargetUserName=account, **kwargs
    )


def make_logoff(seconds: float, logon_id: str, **kwargs: str) -> tuple:
    return make_event(seconds, "4634", TargetLogonId=logon_id, **kwargs)


def test_monthly_cube_includes_all_subtotals(run):
    lines = make_delivery(
        "31/01/2024 S tea 1,5", "01/02/2024 s TEA 2", "30/02/2024 s tea 9"
    )
    monthly_totals = [(JANUARY, 1, 1.5), (FEBRUARY, 1, 2), (None, 2, 3.5)]
    group_keys = itertools.product(["s", None], ["tea", None])
    actual = run("sales_monthly_cube", shop_feed_lines=lines)
    assert len(actual) == 12
    assert set(actual) == {
        (*key, *totals) for key in group_keys for totals in monthly_totals
    }


def test_top_categories_break_ties_by_name_and_include_refunds(run):
    lines = make_delivery(
        "x s d 4", "x s c 4", "x s b 9", "x s b -1", "x s e 4", "x t a 1", "x t a -1"
    )
    assert set(run("sales_top_categories", shop_feed_lines=lines)) == {
        ("s", 1, "b", 8, 0.4),
        ("s", 2, "c", 4, 0.2),
        ("s", 3, "d", 4, 0.2),
        ("t", 1, "a", 0, None),
    }


def test_rolling_window_spans_seven_calendar_days(run):
    lines = make_delivery("01/03/2024 s c 1", "07/03/2024 s c 10", "08/03/2024 s c 100")
    assert set(run("sales_daily_trend", shop_feed_lines=lines)) == {
        ("s", date(2024, 3, 1), 1, 1, 1),
        ("s", date(2024, 3, 7), 10, 11, 11),
        ("s", date(2024, 3, 8), 100, 110, 111),
    }


def test_month_over_month_growth_requires_previous_calendar_month(run):
    sales = (
        "05/01/2024 s c -4",
        "05/02/2024 s c 0",
        "05/03/2024 s c 6",
        "05/05/2024 s c 7",
    )
    assert set(
        run("sales_month_over_month", shop_feed_lines=make_delivery(*sales))
    ) == {
        ("s", "c", JANUARY, -4, None, None),
        ("s", "c", FEBRUARY, 0, -4, 1.0),
        ("s", "c", MARCH, 6, 0, None),
        ("s", "c", MAY, 7, None, None),
    }


def test_reporting_gap_requires_at_least_three_missing_days(run):
    lines = make_delivery("24/02/2024 s c 1", "27/02/2024 s c 0", "02/03/2024 s c 1")
    assert run("sales_reporting_gaps", shop_feed_lines=lines) == [
        ("s", date(2024, 2, 28), MARCH, 3)
    ]


def test_outlier_detection_in_groups_of_one_to_five_amounts(run):
    amounts_by_category = {
        "one": [7],
        "two": [1, 1000],
        "three": [1, 2, 1000],
        "four": [1, 2, 3, 10],
        "on-the-fence": [-4, 2, 3, 4, 10],
        "five": [-5, 2, 3, 4, 11],
    }
    lines = make_delivery(
        *(
            f"x s {category} {amount}"
            for category, amounts in amounts_by_category.items()
            for amount in amounts
        )
    )
    assert {row[2:] for row in run("sales_amount_outliers", shop_feed_lines=lines)} == {
        ("four", 10, 1, 3),
        ("five", -5, 2, 4),
        ("five", 11, 2, 4),
    }


def test_resent_files_are_compared_as_multisets(run):
    lines = make_delivery(
        "x s c 1", "x s c 1", "junk", number=9, received=at_second(-1)
    )
    lines += make_delivery("x s c 5", "x s c 1", number=2) + make_delivery(
        "x s c 1", "x s c 5", number=3
    )
    lines += make_delivery("x s c 8", number=4, file="other")
    actual = run("sales_resent_file_changes", shop_feed_lines=lines)
    assert sorted(actual) == [(2, 9, 1, 2, 4), (3, 2, 0, 0, 0)]


def test_sale_is_late_after_more_than_fourteen_days(run):
    lines = make_delivery("25/02/2024 s c 1", "24/02/2024 s c 1", "24/02/2024 s c none")
    lines += make_delivery("header", number=2)
    assert run("sales_feed_quality", shop_feed_lines=lines) == [
        ("feed", 2, 1, 4, 2, 1, 0.5)
    ]


def test_restatement_cutoff_is_seven_days_after_month_end(run):
    cutoff = datetime(2024, 2, 8)
    before_cutoff = cutoff - timedelta(seconds=1)
    lines = make_delivery("05/01/2024 s c 1", number=1, received=datetime(2024, 1, 9))
    lines += make_delivery(
        "05/01/2024 s c 2", "05/01/2024 t c 7", number=2, received=before_cutoff
    )
    lines += make_delivery(
        "05/01/2024 s c 5", "05/01/2024 t c 7", number=3, received=cutoff
    )
    assert run("sales_restatements", shop_feed_lines=lines) == [("s", JANUARY, 2, 5)]


def test_failed_logon_burst_allows_gaps_up_to_five_minutes(run):
    def make_failed_logons(account: str, *offsets: float) -> list[tuple]:
        return [
            make_event(seconds, "4625", TargetUserName=account) for seconds in offsets
        ]

    events = [*make_failed_logons("al", 0, 0, 1, 2, 302), make_logon(602, "1")]
    events += [
        *make_failed_logons("bo", 0, 1, 2, 3, 4),
        make_logon(304 + TICK, "2", "bo"),
        make_logon(3, "3", "bo"),
    ]
    events += make_failed_logons("cy", 0, 1, 2, 3, 303 + TICK)
    assert_same_rows(
        run("failed_logon_bursts", forwarded_events=events),
        [
            ("h", "al", at_second(0), at_second(302), 5, True),
            ("h", "bo", at_second(0), at_second(4), 5, False),
        ],
    )


def test_outage_starts_at_first_of_consecutive_stop_events(run):
    states = [
        (0, "running"),
        (1, "stopped"),
        (2, "stopped"),
        (3, "paused"),
        (4, "running"),
    ]
    states += [(5, "running"), (5, "stopped"), (6, "stopped")]
    events = [
        make_event(seconds, "7036", ServiceName="dns", State=state)
        for seconds, state in states
    ]
    assert_same_rows(
        run("service_outages", forwarded_events=events),
        [
            ("h", "dns", at_second(1), at_second(4)),
            ("h", "dns", at_second(5), at_second(5)),
            ("h", "dns", at_second(6), None),
        ],
    )


def test_spike_baseline_covers_exactly_the_previous_24_hours(run):
    def make_burst(host: str, seconds: float, count: int) -> list[tuple]:
        return [make_event(seconds, "1", host) for _ in range(count)]

    events = (
        make_burst("few", 0, 19)
        + make_burst("even", 0, 20)
        + make_burst("even", -DAY, 96)
    )
    events += (
        make_burst("h", HOUR - TICK, 20)
        + make_burst("h", -DAY, 95)
        + make_burst("h", -DAY - TICK, 1)
    )
    spikes = run("event_hourly_spikes", forwarded_events=events)
    assert [row for row in spikes if row[1] == NOON] == [("h", NOON, 20, 95)]


def test_forwarding_delays_use_first_arrival_of_duplicate_events(run):
    events = [
        make_event(seconds, "1", delay=delay)
        for seconds, delay in enumerate([-30, 2, 4, 900])
    ]
    duplicate_event = (next(_message_ids), "h", at_second(DAY), events[1][3])
    assert run(
        "event_forwarding_delays", forwarded_events=[*events, duplicate_event]
    ) == [("h", 4, -30, 2, 900)]


def test_self_closing_first_event_id_yields_null_code_in_window_counts(run):
    message_id, host, received, xml = make_event(0, "3")
    events = [
        (message_id, host, received, xml.replace("<EventID>", "<EventID/><EventID>"))
    ]
    assert_same_rows(
        run("stream_event_window_counts", forwarded_events=events),
        [(at_second(-30 * MINUTE), None, 1), (NOON, None, 1)],
    )
    assert run("event_load_table", forwarded_events=events)[0][2] == "3"


def test_bm25_scores(run):
    lines = [("x", "a", 1, "cat cat the dog"), ("x", "b", 1, "Dog")]
    actual = run(
        "search_ranked",
        text_lines=lines,
        stop_list=[(1, "the")],
        saved_searches=[(1, "dog cat CAT")],
    )
    # The documents have lengths 3 and 1, so the length normalization terms are 1.65 and 0.75.
    cat_idf, dog_idf = log(2), log(1.2)
    assert_same_rows(
        actual,
        [
            (1, 1, "a", cat_idf * 4.4 / 3.65 + dog_idf * 2.2 / 2.65),
            (1, 2, "b", dog_idf * 2.2 / 1.75),
        ],
    )


def test_snippet_is_first_line_with_most_distinct_search_terms(run):
    texts = ["cat cat cat", "a Dog, a cat", "cat dog"]
    lines = [("x", "a", line_no, text) for line_no, text in enumerate(texts, 1)]
    actual = run("search_snippets", text_lines=lines, saved_searches=[(1, "cat dog")])
    assert actual == [(1, 1, "a", "x", 2, 2, "a Dog, a cat")]


def test_phrase_matches_can_overlap_but_not_span_lines(run):
    texts = {1: "ha", 2: "ha aha", 5: "Ha, ha HA ha!", 6: "ha ha"}
    lines = [("x", "a", line_no, text) for line_no, text in texts.items()]
    searches = [(1, "ha ha"), (2, "ha ha ha"), (3, None), (4, "aha ha")]
    assert_same_rows(
        run("search_phrases", text_lines=lines, saved_searches=searches),
        [(1, "x", "a", 4, 5), (2, "x", "a", 2, 5)],
    )


def test_stop_words_count_toward_token_positions(run):
    lines = [
        ("x", "a", 9000, "cat"),
        ("x", "a", 2, "The cat  the dog"),
        ("y", "a", 1, " cat"),
    ]
    assert_same_rows(
        run("index_positions", text_lines=lines, stop_list=[(1, "the")]),
        [
            ("cat", "x", "a", 2, "2,5"),
            ("dog", "x", "a", 1, "4"),
            ("cat", "y", "a", 1, "1"),
        ],
    )


def test_completions_rank_by_document_frequency_before_term_frequency(run):
    lines = [("x", "a", 1, "to toy toy toy top"), ("x", "b", 1, "top")]
    actual = run("search_completions", text_lines=lines, stop_list=[(1, "to")])
    assert sorted(row[:3] for row in actual) == [
        *(
            (prefix, *completion)
            for prefix in ("t", "to")
            for completion in [(1, "top"), (2, "toy")]
        ),
        ("top", 1, "top"),
        ("toy", 1, "toy"),
    ]


def test_only_files_matching_another_shelf_vocabulary_are_flagged(run):
    lines = [
        (shelf, file_name, 1, f"{shelf} " * 40)
        for shelf in ("ore", "sea")
        for file_name in "abc"
    ]
    actual = run(
        "file_shelf_review", text_lines=[*lines, ("ore", "stray", 1, "sea " * 40)]
    )
    assert [row[:4] for row in actual] == [("ore", "stray", "ore", "sea")]


def test_name_history_and_point_in_time_logon_attribution(run):
    changes = [
        (1, 10, False, "ghost"),
        (2, 10, False, "al"),
        (3, 20, False, "bo"),
        (4, 30, True, None),
    ]
    changes.append((5, 40, False, "bo"))
    tables = {
        "user_accounts": [(7, "al", None)],
        "user_changes": [
            (change_id, 7, at_second(seconds), is_deleted, name, None)
            for change_id, seconds, is_deleted, name in changes
        ],
        "forwarded_events": [
            make_logon(20 - TICK, "1", "AL"),
            make_logon(20, "2"),
            make_logon(20, "3", "bo"),
        ],
    }
    assert_same_rows(
        run("users_name_history", **tables),
        [
            (7, None, at_second(20), "al"),
            (7, at_second(20), at_second(30), "bo"),
            (7, at_second(40), None, "bo"),
        ],
    )
    assert_same_rows(
        [row[:4] for row in run("users_logon_attribution", **tables)],
        [("al", 1, 7, 1), ("al", 0, None, 1), ("bo", 1, 7, 1)],
    )
