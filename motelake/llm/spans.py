"""Find and replace text spans using only built-in Spark functions.

A span has a ``start`` and an exclusive ``end``, both zero-based code point offsets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_CHARS = 2048

# Returns the substring between a start offset and an exclusive end offset.
SubstringFn = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Detector:
    """Detects one ``kind`` of span: leftmost, non-overlapping matches of a Java regex ``pattern`` that pass ``accept``.

    ``clue`` is a prefilter, either a substring that every match contains or a row predicate. Texts that fail it are
    not searched.
    """

    kind: str
    pattern: str
    accept: Callable[[Column], Column] = lambda value: F.lit(True)
    clue: str | Column = ""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark reuses no subexpressions in or across array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def bisect_last_at_most(
    sorted_array: Column, is_at_most: Callable[[Column], Column]
) -> Column:
    """Binary search for the zero-based index of the last element satisfying ``is_at_most``, or 0 if there is none."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            is_at_most(F.get(sorted_array, index + step)), index + step
        ).otherwise(index)

    return F.aggregate(F.reverse(_powers_of_two(sorted_array)), F.lit(0), advance)


def with_fast_substring(text: Column, body: Callable[[SubstringFn], Column]) -> Column:
    """Call ``body`` with a substring function whose cost depends on the substring's length rather than the text's.

    Spark's ``substr`` scans code points from the start on every call, so long texts are split into blocks first.
    """

    def substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
        block_indices = F.sequence(
            (start / BLOCK_CHARS).cast("int"), (end / BLOCK_CHARS).cast("int")
        )
        covering_text = F.array_join(
            F.transform(block_indices, lambda index: F.get(blocks, index)), ""
        )
        return F.substr(covering_text, start % BLOCK_CHARS + 1, end - start)

    split_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}+"), 0)
    blocks = F.when(F.octet_length(text) > BLOCK_CHARS, split_blocks).otherwise(
        F.array(text)
    )
    return let(
        blocks,
        lambda bound_blocks: body(
            lambda start, end: substring_from_blocks(bound_blocks, start, end)
        ),
    )


def to_code_point_offsets(text: Column, spans: Column) -> Column:
    """Convert each span's ``start`` and ``end`` from UTF-8 byte offsets to code point offsets in a single text scan."""

    def count_code_points_before(byte_offsets: Column, text_bytes: Column) -> Column:
        def segment_length(offset: Column, index: Column) -> Column:
            previous_offset = F.coalesce(F.get(byte_offsets, index - 1), F.lit(0))
            return F.length(
                F.substr(
                    text_bytes, previous_offset + 1, offset - previous_offset
                ).cast("string")
            )

        return _prefix_scan(
            F.transform(byte_offsets, segment_length), lambda a, b: a + b
        )

    def convert_span(
        span: Column, byte_offsets: Column, char_offsets: Column
    ) -> Column:
        def convert_offset(offset: Column) -> Column:
            return char_offsets[
                bisect_last_at_most(
                    byte_offsets, lambda byte_offset: byte_offset <= offset
                )
            ]

        return span.withField("start", convert_offset(span.start)).withField(
            "end", convert_offset(span.end)
        )

    def convert_spans(byte_offsets: Column) -> Column:
        char_offsets = let(
            text.cast("binary"),
            lambda text_bytes: count_code_points_before(byte_offsets, text_bytes),
        )
        return let(
            char_offsets,
            lambda bound_offsets: F.transform(
                spans, lambda span: convert_span(span, byte_offsets, bound_offsets)
            ),
        )

    return let(F.sort_array(F.concat(spans.start, spans.end)), convert_spans)


def find_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return the spans from all detectors, sorted by ``start`` and then by ``rank``, the detector's index in the list.

    Each span also has an ``end``, a ``kind`` and the matched ``value``. ``text`` must not be null.
    """
    return F.sort_array(
        F.concat(
            *(
                _find_matches(text, detector, rank)
                for rank, detector in enumerate(detectors)
            )
        )
    )


def replace(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace ``spans``, which must be sorted by start. Overlapping spans are merged and use the first's replacement."""

    def rewrite(running_max_end: Column, substring: SubstringFn) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(running_max_end, index - 1), F.lit(0))
            return F.when(
                span.start >= previous_end,
                F.concat(substring(previous_end, span.start), replacement(span)),
            )

        tail = substring(F.array_max(running_max_end), F.octet_length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    rewritten = with_fast_substring(
        text,
        lambda substring: let(
            _prefix_scan(spans.end, F.greatest),
            lambda running_max_end: rewrite(running_max_end, substring),
        ),
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans`` into sorted (``start``, ``end``) intervals."""

    def merge_intervals(endpoints: Column) -> Column:
        # With starts and ends sorted independently, there is a gap wherever an end precedes the next start.
        starts, ends = endpoints[0], endpoints[1]
        merged_starts = F.filter(
            starts, lambda start, index: (index == 0) | (F.get(ends, index - 1) < start)
        )
        merged_ends = F.filter(
            ends,
            lambda end, index: F.coalesce(end < F.get(starts, index + 1), F.lit(True)),
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.array(F.sort_array(spans.start), F.sort_array(spans.end)), merge_intervals
    )


def drop_nested_spans(spans: Column, always_keep: Callable[[Column], Column]) -> Column:
    """Drop each of the sorted ``spans`` that is contained in an earlier one, unless it satisfies ``always_keep``."""

    def drop_nested(running_max_end: Column) -> Column:
        return F.filter(
            spans,
            lambda span, index: always_keep(span)
            | (span.end > F.coalesce(F.get(running_max_end, index - 1), F.lit(0))),
        )

    return let(_prefix_scan(spans.end, F.greatest), drop_nested)


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Return the spans of the given kinds."""
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, without exposing the matched text."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _find_matches(text: Column, detector: Detector, rank: int) -> Column:
    """Find one detector's spans. Spark returns no match offsets, so they are summed from match and gap lengths."""

    def build_span(value: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(value),
            "rank": F.lit(rank),
            "end": end,
            "kind": F.lit(detector.kind),
        }
        return F.struct(
            *(column.alias(name) for name, column in fields.items()),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, detector.pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            matches, _prefix_scan(segment_lengths, lambda a, b: a + b), build_span
        )
        return F.when(
            F.exists(matches, detector.accept),
            F.filter(spans, lambda span: detector.accept(span.value)),
        )

    passes_prefilter = (
        text.contains(detector.clue)
        if isinstance(detector.clue, str)
        else detector.clue
    )
    return F.coalesce(
        F.when(
            passes_prefilter,
            let(F.regexp_extract_all(text, F.lit(detector.pattern), 0), locate_matches),
        ),
        F.array(),
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of non-negative numbers by stride doubling, as repeated appends are quadratic."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, index: combine(
                value, F.coalesce(F.get(acc, index - stride), F.lit(0))
            ),
        )

    return let(
        numbers.cast("array<int>"),
        lambda values: F.aggregate(_powers_of_two(values), values, scan_step),
    )


def _powers_of_two(values: Column) -> Column:
    """Return enough powers of two (1, 2, 4, ...) to cover the length of ``values``."""
    exponents = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
    return F.transform(
        exponents, lambda exponent: F.call_function("shiftleft", F.lit(1), exponent)
    )
