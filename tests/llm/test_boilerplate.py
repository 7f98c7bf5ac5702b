from __future__ import annotations

from tallyhouse.llm.boilerplate import hash_lines, remove_boilerplate, widespread_lines
from tests.llm.texts import index_by_id
from tests.support import assert_same_rows

DOCS_SCHEMA = "doc_id long, source string, text string"


def test_threshold_counts_distinct_sites_not_occurrences(table):
    rows = [(n, "big", f"house line\nstory {n}") for n in range(50)]
    rows += [
        (50 + n, site, f"two sites\n\n three sites\r\nown {n}")
        for n, site in enumerate("ab")
    ]
    rows += [(52, None, "three sites\n\t\nthree sites")]
    cleaned = index_by_id(remove_boilerplate(table(rows, DOCS_SCHEMA), min_sites=3))
    assert cleaned[7].text == "house line\nstory 7"
    assert (cleaned[50].text, cleaned[50].n_lines, cleaned[50].n_removed) == (
        "two sites\n\nown 0",
        4,
        1,
    )
    assert (cleaned[52].text, cleaned[52].n_removed) == ("\t", 2)


def test_keep_first_preserves_line_in_lowest_doc_id(table):
    rows = [
        (None, "a", "menu"),
        (4, "b", "menu\nx"),
        (4, "b", "menu\nx"),
        (5, "c", "y\nmenu"),
    ]
    rows += [(5, "c", "menu\nz"), (6, "d", None), (7, "e", "")]
    cleaned_df = remove_boilerplate(
        table(rows, DOCS_SCHEMA), min_sites=3, keep_first=True
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_lines"),
        [
            (None, "", 1),
            *[(4, "menu\nx", 2)] * 2,
            (5, "y", 2),
            (5, "z", 2),
            (6, None, 0),
            (7, "", 1),
        ],
    )


def test_only_lines_near_the_threshold_are_counted_exactly(table, as_on_a_cluster):
    site_counts = [100, 595, 598, 599, 600, 601, 602, 605, 1500]
    rows = [
        (n, f"site {n}", "\n".join(f"on {s}" for s in site_counts if n < s))
        for n in range(1500)
    ]
    result = widespread_lines(
        hash_lines(table(rows, DOCS_SCHEMA)), 600, sketch_bits=8
    ).collect()
    assert sorted(row.n_sites for row in result if row.exact) == [600, 601, 602, 605]
    assert len([row for row in result if not row.exact]) == 1


def test_handles_document_with_many_boilerplate_lines(table):
    boilerplate = "\n".join(f"line {n}" for n in range(60_000))
    cleaned_df = remove_boilerplate(
        table([(0, "a", boilerplate), (1, "b", f"{boilerplate}\nown")], DOCS_SCHEMA), 2
    )
    assert_same_rows(
        cleaned_df.select("text", "n_removed"), [("", 60_000), ("own", 60_000)]
    )
