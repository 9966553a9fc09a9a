"""Tests for PII masking, checked against Python regular expressions and hand-computed disclosure scores."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from motelake.llm.personal_data import (
    RedactionPolicy,
    compute_disclosure_scores,
    sanitise,
)
from tests.llm.building import collect_sorted_by_id, documents, with_conflicting_columns

# All names, addresses and numbers in this file are synthetic test data.
FRAGMENTS = ["a@b", ".cc", ".", "@", "10.2", ".0255", ".256", "+1", " ", "-", "(555)"]
FRAGMENTS += ["4111 1111 1111 1111", "18", "é𝄞", "x"]
CORPUS = [
    "ask the luthier quenby at q@example.org today",
    "q@example.org is the luthier Quenby." + " and so on" * 20 + " Regards, QUENBY",
    "the zyzzyva keeper uses 192.0.2.7",
    "192.0.2.7 hosts zyzzyva pages",
    "onlyonce wrote from o@example.org",
    *(f"the quiet luthier number{i}" for i in range(15)),
]


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def identifier_spans(content):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, content or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_identifier_spans_match_reference_regex_search(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(300)] + [
        "a@b.cc_d@e.ff",
        None,
        "",
    ]
    rows = collect_sorted_by_id(sanitise(documents(spark, texts)))
    actual = [
        [tuple(span)[:3] for span in row.personal_spans if span.kind in PATTERNS]
        for row in rows
    ]
    assert actual == list(map(identifier_spans, texts))
    assert {kind for spans in actual for kind, _, _ in spans} == set(PATTERNS)


def test_disclosure_is_pmi_divided_by_entity_information_content(spark):
    scores = {
        row.term: row.disclosure
        for row in compute_disclosure_scores(documents(spark, CORPUS)).collect()
    }
    assert scores["quenby"] == pytest.approx(1) and scores["onlyonce"] == pytest.approx(
        1
    )
    assert scores["keeper"] == pytest.approx(
        math.log((1 / 1.5) / (2 / 20)) / -math.log(2 / 20)
    )
    assert scores["luthier"] == pytest.approx(
        math.log((2 / 17) / (2 / 20)) / -math.log(2 / 20)
    )


def test_generalises_or_redacts_revealing_terms_and_preserves_clean_documents(spark):
    sanitised_df = sanitise(documents(spark, CORPUS))
    assert [row.sanitised_text for row in collect_sorted_by_id(sanitised_df)] == [
        "ask the luthier qu* at [EMAIL] today",
        "[EMAIL] is the luthier qu*." + " and so on" * 20 + " Regards, qu*",
        "the [REDACTED] keeper uses [IP]",
        "[IP] hosts [REDACTED] pages",
        "[REDACTED] [REDACTED] [REDACTED] [EMAIL]",
        *CORPUS[5:],
    ]
    assert "Python" not in sanitised_df._jdf.queryExecution().executedPlan().toString()


def test_redacts_terms_regardless_of_distance_from_entity(spark):
    filler = "and so on " * 30
    texts = (
        ["Quenby q@example.org"] * 2
        + [f"Quenby {filler}q@example.org"] * 2
        + [f"Vexley {filler}192.0.2.7"] * 2
    )
    rows = collect_sorted_by_id(sanitise(documents(spark, texts + [filler] * 30)))
    masked = (
        ["[REDACTED] [EMAIL]"] * 2
        + [f"[REDACTED] {filler}[EMAIL]"] * 2
        + [f"[REDACTED] {filler}[IP]"] * 2
    )
    assert [row.sanitised_text for row in rows] == masked + [filler] * 30


def test_revealing_terms_match_brute_force_scoring(spark):
    rng = random.Random(0)
    terms = [{f"w{int(rng.paretovariate(0.4))}" for _ in range(40)} for _ in range(200)]
    entities = [
        {f"p{int(rng.paretovariate(0.4))}@example.org" for _ in range(n % 4)}
        for n in range(200)
    ]
    doc_counts = Counter(token for tokens in terms + entities for token in tokens)
    cooccurrences = Counter(
        (entity, term)
        for doc_terms, doc_entities in zip(terms, entities)
        for term in doc_terms
        for entity in doc_entities
    )

    def is_revealing(term, entity):
        smoothing = (
            1 - 1 / doc_counts[entity] if cooccurrences[entity, term] == 1 else 0
        )
        return (
            1
            + math.log(cooccurrences[entity, term] / (doc_counts[term] + smoothing))
            / math.log(200 / doc_counts[entity])
            >= 0.7
        )

    texts = [
        " ".join(sorted(doc_terms | doc_entities))
        for doc_terms, doc_entities in zip(terms, entities)
    ]
    for row, doc_terms, doc_entities in zip(
        collect_sorted_by_id(sanitise(documents(spark, texts), RedactionPolicy(0.7))),
        terms,
        entities,
        strict=True,
    ):
        actual = {
            row.text[span.start : span.end]
            for span in row.personal_spans
            if span.kind == "revealing"
        }
        assert actual == {
            term
            for term in doc_terms
            for entity in doc_entities
            if is_revealing(term, entity)
        }


def test_configured_names_are_treated_as_entities(spark):
    texts = [
        "Mara O. Lind of vexhollow",
        "vexhollow's MARA O. LIND",
        "Mara O. Lindqvist of town",
        "of",
        "s",
        "town",
    ]
    rows = collect_sorted_by_id(
        sanitise(documents(spark, texts), RedactionPolicy(names=["Mara O. Lind"]))
    )
    assert [row.sanitised_text for row in rows] == [
        "[NAME] of [REDACTED]",
        "[REDACTED]'s [NAME]",
        *texts[2:],
    ]


def test_long_character_runs_do_not_hang_or_overflow_regex_search(spark):
    runs = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "1 " * 100_000,
        "+" + "1." * 3 + "(" * 100_000,
    ]
    texts = [f"{run} x 192.0.2.{i}" for i, run in enumerate(runs)] + [
        "a@b" + ".c" * 50_000
    ]
    # Each run also appears in a document without an address, so it is not flagged as a revealing term.
    rows = collect_sorted_by_id(
        sanitise(documents(spark, texts + runs)).select("doc_id", "sanitised_text")
    )
    assert [row.sanitised_text for row in rows] == [f"{run} x [IP]" for run in runs] + [
        "[EMAIL]"
    ] + runs


def test_handles_overlapping_spans_duplicate_rows_nulls_and_conflicting_columns(spark):
    docs = documents(
        spark, ["é 192.0.2.7@example.org é"] * 2 + [None, "é"], ids=[1, 1, 2, None]
    )
    docs = with_conflicting_columns(
        docs, "personal_spans", "sanitised_text", "entity", "document"
    )
    sanitised_df = sanitise(docs)
    assert sanitised_df.columns == docs.columns
    assert [row.sanitised_text for row in collect_sorted_by_id(sanitised_df)] == [
        "é [EMAIL] é"
    ] * 2 + [None, "é"]
    assert sanitise(docs.limit(0)).collect() == []
