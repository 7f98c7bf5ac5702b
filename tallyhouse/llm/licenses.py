"""Detect licenses named or quoted in a text using ordered signature rules.

The rules in `license_rules.txt` are regular expressions over words. A keyword prefilter runs only
the rules whose keywords all appear in the text, which for most texts is none. Overlapping
detections are then resolved: the higher priority wins, and at equal priority a detection suppresses
those it contains.

The rules are a literal in the query plan and each row is processed independently in the JVM, so a
scan needs no shuffle and is not subject to skew.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    concat,
    exists,
    expr,
    flatten,
    forall,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tallyhouse.llm.documents import let, text_or_empty, with_struct_fields

# Maps each rule kind to its (priority, confidence).
RULE_KINDS = {
    "denial": (6, 0.0),
    "tag": (5, 1.0),
    "clause": (4, 0.95),
    "base": (3, 0.85),
    "name": (3, 0.85),
    "family": (2, 0.6),
    "hint": (1, 0.3),
}
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Rule(NamedTuple):
    kind: str
    label: str
    keywords: list[str]
    pattern: str


def get_builtin_rules() -> list[Rule]:
    """Load the built-in rules in file order."""
    rules_file = resources.files(__package__) / "license_rules.txt"
    rules = []
    kind = None
    for line in rules_file.read_text("utf-8").splitlines():
        if line.startswith("["):
            kind = line.strip("[]")
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(" | ")
            rules.append(Rule(kind, label, keywords.split(), pattern))
    return rules


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Scan each text for licenses and add `n_words`, `detections`, `labels` and `score`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    detection has zero-based `first_word` and `last_word` positions, its rule's `kind` and `label`,
    and a `stands` flag that is true if it is accepted after overlap resolution. Base detections are
    always accepted and denials never are. `detections` lists all of them, `labels` has the sorted
    distinct labels of the accepted ones, and `score` is their highest confidence, or 0 if none.

    A null text is treated as empty and has no detections. Rows are scanned independently, so null
    ids and duplicate rows need no special handling. Runtime is linear in text length and in the
    number of detections. Empty input gives empty output. Other columns pass through unless an
    output column has the same name.
    """
    rules = rules or get_builtin_rules()
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})

    def scan_words(words: Column) -> Column:
        present_keywords = array_intersect(words, expr(_sql_array(keywords)))
        candidate_rules = let(
            present_keywords,
            lambda present: _prefilter_rules(_rules_literal(rules), present),
        )
        detections = let(
            candidate_rules,
            lambda candidates: let(_match_rules(words, candidates), _resolve_overlaps),
        )
        return let(detections, lambda resolved: _summarize_detections(words, resolved))

    lowercase_text = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return with_struct_fields(
        docs, let(regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0), scan_words)
    )


def _sql_string_literal(text: str) -> str:
    return "'" + json.dumps(text, ensure_ascii=False)[1:-1].replace("'", r"\'") + "'"


def _sql_array(values: Sequence[str]) -> str:
    return f"array({', '.join(map(_sql_string_literal, values))})"


def _rules_literal(rules: Sequence[Rule]) -> Column:
    """Build an array literal of the rules, rewriting patterns to match position-tagged words."""
    entries = []
    for rule_index, rule in enumerate(rules):
        priority, confidence = RULE_KINDS[rule.kind]
        body = rule.pattern.replace(r"\w", "[^<>]").replace(" ", r"(?:<\d+>)")
        pattern = _sql_string_literal(rf"<\d+>(?:{body})(?![^<])")
        entries.append(
            f"named_struct('number', {rule_index}, 'kind', '{rule.kind}', 'priority', {priority},"
            f" 'confidence', {confidence}D, 'label', {_sql_string_literal(rule.label)},"
            f" 'keywords', {_sql_array(rule.keywords)}, 'pattern', {pattern})"
        )
    return expr(f"array({', '.join(entries)})")


def _prefilter_rules(rules: Column, present_keywords: Column) -> Column:
    """Return the rules whose keywords are all in `present_keywords`."""

    def has_all_keywords(rule: Column) -> Column:
        return forall(
            rule["keywords"], lambda keyword: array_contains(present_keywords, keyword)
        )

    return when(
        size(present_keywords) > 0, F.filter(rules, has_all_keywords)
    ).otherwise(array())


def _match_rules(words: Column, rules: Column) -> Column:
    """Return all rule matches sorted by position. Words are tagged by index, as in `<7>license`."""

    def find_matches(tagged_text: Column, rule: Column) -> Column:
        def build_detection(match: Column) -> Column:
            return struct(
                regexp_extract(match, r"^<(\d+)", 1).cast("long").alias("first_word"),
                regexp_extract(match, r"<(\d+)>[^<]*\z", 1)
                .cast("long")
                .alias("last_word"),
                *(rule[name].alias(name) for name in ("number", "kind", "label")),
                *(rule[name].alias(name) for name in ("priority", "confidence")),
            )

        return transform(
            regexp_extract_all(tagged_text, rule["pattern"], 0), build_detection
        )

    def find_all_matches(tagged_text: Column) -> Column:
        return sort_array(
            flatten(transform(rules, lambda rule: find_matches(tagged_text, rule)))
        )

    tagged_words = transform(
        words, lambda word, index: concat(lit("<"), index, lit(">"), word)
    )
    detections = let(array_join(tagged_words, ""), find_all_matches)
    return when(size(rules) > 0, detections).otherwise(array())


def _suppresses(other: Column, detection: Column) -> Column:
    first = detection["first_word"]
    last = detection["last_word"]
    overlaps = (other["first_word"] <= last) & (first <= other["last_word"])
    contains = (other["first_word"] <= first) & (last <= other["last_word"])
    same_span = (other["first_word"] == first) & (other["last_word"] == last)
    return when(
        other["priority"] == detection["priority"],
        contains & (~same_span | (other["number"] < detection["number"])),
    ).otherwise(overlaps & (other["priority"] > detection["priority"]))


def _resolve_overlaps(detections: Column) -> Column:
    """Add a `stands` flag to each detection, indicating whether it is accepted.

    A rule starts at most one match per word, so the distance between overlapping detections in the
    sorted array is at most the number of matched rules times the length of the longest match.
    """

    def resolve_within(radius: Column) -> Column:
        def flag_detection(detection: Column, index: Column) -> Column:
            neighbors = F.slice(
                detections, greatest(index - radius, lit(0)) + 1, 2 * radius + 1
            )
            is_suppressed = exists(
                neighbors, lambda other: _suppresses(other, detection)
            )
            kind = detection["kind"]
            return detection.withField(
                "stands", (kind == "base") | (kind != "denial") & ~is_suppressed
            )

        return transform(detections, flag_detection)

    max_span = array_max(
        transform(detections, lambda d: d["last_word"] - d["first_word"] + 1)
    )
    return let(
        size(array_distinct(detections["number"])) * max_span.cast("int"),
        resolve_within,
    )


def _summarize_detections(words: Column, detections: Column) -> Column:
    accepted = F.filter(detections, lambda detection: detection["stands"])
    return struct(
        size(words).cast("long").alias("n_words"),
        detections.alias("detections"),
        sort_array(array_distinct(accepted["label"])).alias("labels"),
        coalesce(array_max(accepted["confidence"]), lit(0.0)).alias("score"),
    )
