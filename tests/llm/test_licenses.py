from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.licenses import RULE_KINDS, Rule, scan_licenses, get_builtin_rules
from tests.llm.texts import EDGE_CASE_TEXTS, index_by_id

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC-BY-NC-SA 3.0": ["cc-by-nc", "cc-by-nc-sa"],
    "licensed under the GNU General Public\nLicense, version 3.": ["gpl-3"],
    "See the GNU General Public License for details": ["gpl"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "LGPL-2.1 or GPLv3": ["gpl-3", "lgpl-2.1"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "the 3-clause BSD license": ["bsd-3-clause"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Attribution - Pas d’Utilisation Commerciale": ["cc-by-nc"],
    "© 2020. Tous droits réservés. All rights reserved.": ["all-rights-reserved"],
    "This is not licensed under the GPL version 2.": [],
    "This is not released under the MIT license.": ["mit"],
    "The map is not in the public domain.": [],
    "Wir fahren mit dem Zug, submit licenses to Apache county.": [],
    "thunder the MIT licenses": [],
}


def test_assigns_most_specific_license_label(documents):
    result = index_by_id(scan_licenses(documents(list(NOTICES))))
    assert {row.text: row.labels for row in result.values()} == NOTICES
    assert all((0 < row.score <= 1) == bool(row.labels) for row in result.values())


def test_resolves_overlaps_by_priority_containment_and_order(documents):
    rules = [
        Rule("name", "earlier", ["a"], "a b"),
        Rule("name", "later", ["a"], "a b"),
        Rule("name", "containing", ["c"], "a b c"),
        Rule("name", "overlapping", ["d"], "c d"),
        Rule("tag", "stronger", ["e"], "d e"),
        Rule("name", "gated", ["absent"], "a"),
    ]
    result = index_by_id(
        scan_licenses(documents(["a b", "x a b c", "a b c d", "a b c d e"]), rules)
    )
    assert [result[n].labels for n in range(4)] == [
        ["earlier"],
        ["containing"],
        ["containing", "overlapping"],
        ["containing", "stronger"],
    ]
    spans = [
        (detection.first_word, detection.last_word, detection.stands)
        for detection in result[1].detections
    ]
    assert spans == [(1, 2, False), (1, 2, False), (1, 3, True)]


def make_rule_examples(rule: Rule) -> list[str]:
    examples = []

    @settings(max_examples=8, deadline=None, derandomize=True)
    @given(st.from_regex(rule.pattern.replace(r"\w", "[xyz]"), fullmatch=True))
    def gather(example: str) -> None:
        examples.append(example)

    gather()
    return examples


def test_keyword_prefilter_preserves_all_rule_matches(documents):
    rules = get_builtin_rules()
    assert len(rules) > 250 and {rule.kind for rule in rules} == set(RULE_KINDS)
    texts = [" and ".join(make_rule_examples(rule)) for rule in rules]
    patterns = [re.compile(rf"(?<!\S)(?:{rule.pattern})(?!\S)") for rule in rules]
    for row in scan_licenses(documents(texts)).collect():
        unfiltered_matches = {
            (
                row.text.count(" ", 0, match.start()),
                row.text.count(" ", 0, match.end()),
                rule_index,
            )
            for rule_index, pattern in enumerate(patterns)
            for match in pattern.finditer(row.text)
        }
        assert {
            detection[:3] for detection in row.detections
        } == unfiltered_matches, row.text


def test_handles_edge_case_texts_and_many_detections(documents):
    result = index_by_id(
        scan_licenses(documents(["cc by-nc, " * 20_000, *EDGE_CASE_TEXTS]))
    )
    assert (len(result[0].detections), result[0].detections[-1].first_word) == (
        20_000,
        59_997,
    )
    assert (result[1].n_words, result[1].labels, result[1].score) == (0, [], 0.0)
    assert not any(result[n + 1].detections for n in range(len(EDGE_CASE_TEXTS)))
