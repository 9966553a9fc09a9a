"""Tests for span extraction, offset conversion and replacement, checked against Python slicing."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from motelake.llm import spans
from motelake.llm.spans import BLOCK_CHARS

SCHEMA = "text string, spans array<struct<start:int,end:int>>"
LENGTHS = (
    0,
    1,
    700,
    BLOCK_CHARS - 1,
    BLOCK_CHARS,
    BLOCK_CHARS + 1,
    3 * BLOCK_CHARS,
    5 * BLOCK_CHARS + 7,
)


def make_span_cases() -> list[tuple[str, list[tuple[int, int]]]]:
    """Build texts with 1- to 4-byte UTF-8 characters and sorted spans that overlap and cross or touch block boundaries."""
    rng, cases = random.Random(0), []
    for length in LENGTHS:
        for alphabet in ("ab ", "aé€𝄞\n\r"):
            starts = [
                *rng.choices(range(length), k=min(length, 9)),
                *range(BLOCK_CHARS - 1, length, BLOCK_CHARS),
            ]
            text_spans = sorted(
                (start, min(start + rng.choice((1, 1, 2, 300, 2500)), length))
                for start in starts
            )
            cases.append(("".join(rng.choices(alphabet, k=length)), text_spans))
    return cases


def evaluate_column(spark, rows, column) -> list:
    return [
        row[0] for row in spark.createDataFrame(rows, SCHEMA).select(column).collect()
    ]


def reference_replace_spans(content: str, text_spans: list[tuple[int, int]]) -> str:
    result, cursor = "", 0
    for start, end in text_spans:
        result += f"{content[cursor:start]}#" if start >= cursor else ""
        cursor = max(cursor, end)
    return result + content[cursor:]


def test_fast_substring_matches_python_slicing(spark):
    substrings = spans.with_fast_substring(
        F.col("text"),
        lambda substring: F.transform(
            "spans", lambda span: substring(span.start, span.end)
        ),
    )
    assert evaluate_column(spark, make_span_cases(), substrings) == [
        [content[start:end] for start, end in text_spans]
        for content, text_spans in make_span_cases()
    ]


def test_replace_merges_overlapping_spans(spark):
    masked = spans.replace(F.col("text"), F.col("spans"), lambda _: F.lit("#"))
    assert evaluate_column(spark, [*make_span_cases(), (None, [])], masked) == [
        *(reference_replace_spans(*case) for case in make_span_cases()),
        None,
    ]


def test_converts_byte_offsets_to_code_point_offsets(spark):
    rows = [
        (
            text,
            [
                tuple(len(text[:offset].encode()) for offset in span)
                for span in text_spans
            ],
        )
        for text, text_spans in make_span_cases()
    ]
    code_point_spans = spans.to_code_point_offsets(F.col("text"), F.col("spans"))
    assert evaluate_column(
        spark, [*rows, ("é", None), (None, None)], code_point_spans
    ) == [*(text_spans for _, text_spans in make_span_cases()), None, None]


def test_long_text_is_not_rescanned_for_each_span(spark):
    line = "é𝄞 keep these words, but not that\n"
    num_lines = 100_000
    line_bytes = len(line.encode())
    row = (
        line * num_lines,
        [
            (end - 5, end - 1)
            for end in range(line_bytes, line_bytes * num_lines + 1, line_bytes)
        ],
    )
    code_point_spans = spans.to_code_point_offsets(F.col("text"), F.col("spans"))
    masked = spans.let(
        code_point_spans,
        lambda text_spans: spans.replace(
            F.col("text"), text_spans, lambda _: F.lit("#")
        ),
    )
    start_time = time.monotonic()
    assert evaluate_column(spark, [row], masked) == [
        line.replace("that", "#") * num_lines
    ]
    assert time.monotonic() - start_time < 90
