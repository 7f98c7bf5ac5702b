"""Small input tables with many ties, duplicates, nulls and boundary cases.

All names, addresses and corrupted texts in this module are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

# 30 minutes before DST starts in North America, to expose any use of the local time zone.
START_TIME = datetime(2024, 3, 10, 1, 30)

_AMOUNTS = [
    *(
        "1,5",
        "2.25",
        "-3.75",
        "0",
        "4",
        "5.",
        ",5",
        "+6.10",
        " 7.00  ",
        "1e2",
        "15E-1",
        "900",
    ),
    *(
        "0.005",
        "-0.005",
        "0.004",
        "1.0049",
        "0x1.8p3",
        "2.5d",
        "3F",
        "\x0b8",
        "1,234.56",
    ),
    *("", " ", "nan", "inf", "void", "１２", "9-", ".", "e5", "1e", "--1", "5\xa0"),
]
_DATES = [
    *(
        "30/12/2023",
        "31/12/2023",
        "01/01/2024",
        "05/01/2024",
        "08/01/2024",
        "29/02/2024",
    ),
    *(
        "10/03/2024",
        "17/03/2024",
        "20/03/2024",
        "01/05/2024",
        "01/01/1500",
        "31/12/9999",
    ),
    *("30/02/2024", "1/1/2024", " 01/01/2024", "2024-01-01", "01/01/0000", ""),
]
_WORDS = [
    *(
        "the",
        "The",
        "a",
        "cat",
        "CAT,",
        "cart",
        "coat",
        "dog",
        "dogs",
        "re-use",
        "reuse",
        "r2d2",
    ),
    *(
        "42",
        "café",
        "!!!",
        "a\tb",
        "x\x0by",
        "n\xa0b",
        "\N{BOM}mark",
        "f\x0cf",
        "😀",
        "～",
        "",
    ),
]
_FILES = [
    *(("pets/box", "notes.txt"), ("pets/bin", "notes.txt"), ("tools", "notes.txt")),
    *(("pets/box", "Notes.txt"), ("tools/a", "a+b %20.txt"), ("tools/a", "é,{x}.txt")),
    *(("inbox/new", "plain"), ("/rooted", "_hidden"), ("a=b:c/d", "x.gz"), ("", "")),
]
_NAMES = [
    None,
    "",
    "null",
    " ",
    "al",
    "Al",
    " al ",
    "bo",
    "b,o",
    'q"t',
    "é",
    "É",
    "two\nlines",
]


def make_event_xml(
    event_time: datetime | str, code: str | None, number: object = 1, **fields: str
) -> str:
    """Build an event log XML record from a time, event code, record number and Data fields."""
    timestamp = (
        event_time
        if isinstance(event_time, str)
        else f"{event_time:%Y-%m-%dT%H:%M:%S.%f}Z"
    )
    data = "".join(
        f'<Data Name="{name}">{text}</Data>' for name, text in fields.items()
    )
    event_id = "" if code is None else f"<EventID>{code}</EventID>"
    return (
        f'<Event><System>{event_id}<TimeCreated SystemTime="{timestamp}"/>'
        f"<EventRecordID>{number}</EventRecordID><Channel>Security</Channel></System>"
        f"<EventData>{data}</EventData></Event>"
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 5)


def _make_shop_feed_lines(rng: random.Random) -> list[tuple]:
    def make_line() -> str:
        shop = rng.choice(["Hot", "HOT", "hot", "Épi", " pad ", ""])
        category = rng.choice(["Tea", "tea", "a,b", "{x}:y", "", "Öl"])
        sale = "\t".join([rng.choice(_DATES), shop, category, rng.choice(_AMOUNTS)])
        return rng.choice(
            [sale] * 6 + [f"{sale}\t\t", f"{sale}\tmore", "", "till offline"]
        )

    shared_lines = [make_line() for _ in range(8)]
    deliveries = [
        rng.choices(shared_lines, k=6) + [make_line() for _ in range(40)]
        for _ in range(12)
    ]
    deliveries += [
        ["no sale at all"],
        [
            "01/01/2024\tzero\tup\t5",
            "01/01/2024\tzero\tup\t-5",
            "01/02/2024\tzero\tup\t0",
        ],
        [
            "d\tedge\tnan\tNaN",
            "d\tedge\tinf\t-Infinity",
            "d\tedge\tnan\t1",
            "d\tedge\tover\t1e16",
        ],
        ["d\tedge\tmax\t9999999999999999.99", "d\tedge\tmax\t9999999999999999.995"],
    ]
    rows = []
    for delivery_id, lines in zip(rng.sample(range(100), len(deliveries)), deliveries):
        received_at = datetime(2024, rng.choice([1, 1, 2, 4]), 15)
        metadata = (delivery_id, rng.choice(["f", "F"]), rng.choice("abc"), received_at)
        rows += [(*metadata, line_no, text) for line_no, text in enumerate(lines, 1)]
    return rows


def _make_till_summaries(rng: random.Random) -> list[tuple]:
    def make_entry() -> tuple | None:
        pair = (
            rng.choice(["tea", "Tea", "é", None]),
            rng.choice([2.0, 10.0, -0.5, None]),
        )
        return rng.choice([pair] * 5 + [None])

    edge_amounts = [
        math.nan,
        math.inf,
        -math.inf,
        1.5e7,
        1e-4,
        1e-3,
        2e23,
        9999999.99,
        0.0,
    ]
    totals = [[make_entry() for _ in range(rng.randrange(4))] for _ in range(40)]
    totals += [
        None,
        [("edge", amount) for amount in edge_amounts],
        [("big", 1.5e17), ("small", 1e-9)],
    ]
    shops = ["kiosk", "Kiosk", None]
    rows = [
        (summary_id, rng.choice(shops), START_TIME, entries)
        for summary_id, entries in enumerate(totals)
    ]
    return _with_duplicates(rng, rows)


def _random_line(rng: random.Random) -> str:
    return " ".join(rng.choices(_WORDS[: rng.randrange(4, 30)], k=rng.randrange(7)))


def _make_text_lines(rng: random.Random) -> list[tuple]:
    rows = [
        ("pets/box", "blank", 1, " "),
        ("pets/box", "echo", 1, "\N{BOM}cat cat cat cat"),
    ]
    rows += [
        (folder, "saws", 1, "saw " * 12)
        for folder in ("tools/a", "tools/b", "pets/box")
    ]
    for folder, name in _FILES:
        line_numbers = rng.sample(range(1, 20_000), rng.randrange(1, 16))
        rows += [(folder, name, line_no, _random_line(rng)) for line_no in line_numbers]
    return rows


def _make_text_revisions(rng: random.Random) -> list[tuple]:
    def make_revision(revision_id: int) -> tuple:
        text = "".join(
            _random_line(rng) + rng.choice(["\n", "\r\n", "\r"]) for _ in range(3)
        )
        file_key = rng.choice([*_FILES[1:6], ("new", "notes.txt"), ("new", "fresh")])
        changed_at = START_TIME + timedelta(seconds=rng.randrange(3))
        return (
            revision_id,
            *file_key,
            changed_at,
            rng.choice([text, text, text, "", None]),
        )

    return _with_duplicates(
        rng, [make_revision(revision_id) for revision_id in range(24)]
    )


def _record(rng: random.Random) -> tuple[datetime, str]:
    """Return a random (event time, XML) pair; gaps between events often equal a time threshold."""
    event_time = START_TIME + timedelta(
        hours=rng.choice([0, 0, 0, 0, 1, 24, 25, 120]),
        minutes=rng.choice([0, 0, 5, 10, 30, 60]),
        seconds=rng.choice([0, 0, 0, 5]),
        microseconds=rng.choice([0, 0, 0, 1]),
    )
    ids = ["0x1", "0x1", "0x2", "0X2", "-"]
    account = rng.choice(["al", "AL", "al", "É", "-", "", f"user{rng.randrange(40)}"])
    fields = {
        "4624": {
            "TargetUserName": account,
            "TargetLogonId": rng.choice(ids),
            "WorkstationName": rng.choice(["HOT", "b", "c", "-"]),
            "IpAddress": {"AL": "192.0.2.2", "É": "-"}.get(account, "192.0.2.1"),
        },
        "4625": {
            "TargetUserName": account,
            "IpAddress": rng.choice(["192.0.2.1", "-"]),
        },
        "4634": {"TargetLogonId": rng.choice(ids)},
        "4672": {"SubjectLogonId": rng.choice(ids)},
        "4673": {"SubjectLogonId": rng.choice(ids)},
        "4688": {
            "SubjectLogonId": rng.choice(ids),
            "NewProcessId": rng.choice(ids),
            "NewProcessName": rng.choice(["a.exe", "b.exe", "-"]),
            "ProcessId": rng.choice(ids),
        },
        "7036": {
            "ServiceName": rng.choice(["Agent", "Agent", "agent", "-"]),
            "State": rng.choice(["stopped", "running", "stopped", "Running"]),
        },
    }
    code = rng.choice(
        [*fields, *fields, *fields, "4625", "4625", " 4624", "", "7&amp;", None]
    )
    timestamp = rng.choice(
        [event_time] * 30 + ["", "2024-02-30T00:00:00.000000Z", "2024-03-10T01:30:00Z"]
    )
    number = rng.choice(
        [rng.randrange(300)] * 8 + ["007", "-1", "9" * 18, "9" * 19, ""]
    )
    xml = make_event_xml(timestamp, code, number, **fields.get(code, {}))
    variants = [
        xml.replace('"', "'"),
        xml.replace("><", ">\r\n  <").replace("Security", "System"),
        xml.replace("<EventID>", '<EventID Qualifiers="1">'),
        xml.replace("<EventID>", "<EventID>1</EventID><EventID>"),
        xml.replace("<EventID>", "<EventID /><eventid>"),
        xml.replace("<Channel>Security</Channel>", ""),
        xml[: rng.randrange(len(xml))],
    ]
    return event_time, rng.choice([xml] * 14 + variants)


def _make_event_log_files(rng: random.Random) -> list[tuple]:
    noise = ["", "", "\n", "<", "/Event>", "</Event>", "<Events>", '<Event xmlns="x">']
    texts = [
        "".join(_record(rng)[1] + rng.choice(noise) for _ in range(25))
        for _ in range(8)
    ]
    texts += [
        "",
        "<Event>",
        "<Event></Event><Event>cut<",
        "</Event><Event>a/Event>b</Event>",
    ]
    texts.append(texts[0])
    return [
        (
            file_id,
            rng.choice(["hot", "hot", "b"]),
            START_TIME + timedelta(days=rng.choice([0, 9])),
            text,
        )
        for file_id, text in enumerate(texts, -1)
    ]


def _make_forwarded_events(rng: random.Random) -> list[tuple]:
    events = [
        (rng.choice(["hot"] * 5 + ["Hot", "b", "c"]), *_record(rng)) for _ in range(700)
    ]

    def add_event(host: str, code: str, **fields: str) -> None:
        events.append((host, START_TIME, make_event_xml(START_TIME, code, **fields)))

    add_event("Hot", "1102")
    add_event("instant", "4624", TargetLogonId="0x1", TargetUserName="alone")
    add_event("b", "4624", TargetUserName="Sole")
    add_event("instant", "4634", TargetLogonId="0x1")
    for attempt in range(12):
        add_event(
            rng.choice("bc"),
            "4625",
            TargetUserName=f"guess{attempt}",
            IpAddress="192.0.2.9",
        )
    events += [
        *rng.sample(events, 80),
        ("b", START_TIME, None),
        ("b", START_TIME, "not XML"),
    ]

    delays = [timedelta(minutes=minutes) for minutes in (-10, 0, 0, 60, 90, 120, 9000)]
    rows = [
        (n, host, event_time + rng.choice(delays), xml)
        for n, (host, event_time, xml) in enumerate(events)
    ]
    return _with_duplicates(rng, rows)


def _random_regdate(rng: random.Random) -> date | None:
    boundary_dates = [
        date(2010, 12, 31),
        date(2011, 1, 1),
        date(2012, 12, 31),
        date(2013, 1, 1),
    ]
    return rng.choice(
        [*boundary_dates, *boundary_dates, date(999, 1, 1), date(9999, 12, 31), None]
    )


def _make_user_avro_rows(rng: random.Random, accounts: list[tuple]) -> list[tuple]:
    partition_dirs = [
        "regyear=2011",
        "regyear=2012",
        "regyear=0123",
        "regyear=20115",
        "staging",
    ]
    partition_dirs += ["regyear=x/regyear=2011"]
    random_rows = [
        (
            f"/lake/{rng.choice(partition_dirs)}/u.avro",
            rng.choice([None, *range(30, 50)]),
            name,
        )
        for name in _NAMES * 3
    ]
    account_rows = [
        (
            f"/lake/regyear={regdate.year}/u.avro",
            user_id,
            rng.choice([name, name, "renamed"]),
        )
        for user_id, name, regdate in accounts[:25]
        if regdate
    ]
    return account_rows + _with_duplicates(rng, random_rows)


def _make_user_changes(rng: random.Random) -> list[tuple]:
    def make_change(change_id: int) -> tuple:
        user_id = rng.choice([1] * 6 + [2, 3, 4, 5, 90, 91, 92])
        changed_at = START_TIME + timedelta(seconds=rng.randrange(25))
        name = rng.choice([None, "al", "al", "Al"])
        return (
            change_id,
            user_id,
            changed_at,
            rng.random() < 0.25,
            name,
            _random_regdate(rng),
        )

    return _with_duplicates(rng, [make_change(change_id) for change_id in range(80)])


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    accounts = [
        (n, rng.choice(_NAMES), _random_regdate(rng))
        for n in [*range(40), -(2**63), 2**63 - 1]
    ]
    accounts.append((2**63 - 2, "sole", None))
    searches = [
        None,
        "",
        "?!",
        "the",
        "cat",
        "cat cat",
        "Cat the DOG",
        "dog cat",
        "dog cat",
        "cta",
    ]
    searches += ["x", "at", "caat", "re use", "the the", "zzzzzzzz", "r2d3 dgos"]
    dump_lines = [
        "1,al",
        "null,null",
        ",",
        "1,a,b",
        "1",
        "",
        "x,al",
        " 1,al",
        "+1,",
        "-0, ",
        "1.0,al",
    ]
    dump_lines += [
        f"{2**63},big",
        f"{-(2**63)},least",
        '"1","al"',
        "１,wide",
        "NULL,NULL",
        "1,al",
    ]
    return {
        "shop_feed_lines": _make_shop_feed_lines(rng),
        "till_summaries": _make_till_summaries(rng),
        "text_lines": _make_text_lines(rng),
        "text_revisions": _make_text_revisions(rng),
        "stop_list": list(
            enumerate(["the", "the", "a", "Dog", "cat ", "# note", "never"], 1)
        ),
        "saved_searches": list(enumerate(searches)),
        "event_log_files": _make_event_log_files(rng),
        "forwarded_events": _make_forwarded_events(rng),
        "user_accounts": accounts,
        "user_avro_rows": _make_user_avro_rows(rng, accounts),
        "user_dump_lines": [
            ("users.csv", line_no, line) for line_no, line in enumerate(dump_lines, 1)
        ],
        "user_changes": _make_user_changes(rng),
    }
