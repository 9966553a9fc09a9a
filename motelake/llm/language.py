"""Language identification by cross parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's sample. With ``c`` phrases and a sample of
``n`` bytes, ``c * log2(n)`` estimates the encoded size of the text in bits. The language with the lowest cost is chosen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motelake.llm.arrays import sizes_to_bounds, group_sums
from motelake.llm.automaton import SuffixAutomaton
from motelake.llm.batches import ColumnData, to_utf8_bytes, apply_text_udf
from motelake.llm.corpus import with_struct_fields
from motelake.llm.sampling import sample_texts_by_label

UNDETERMINED_LANGUAGE = "und"
LETTER_PATTERN = r"\p{L}"
BLOCK_BYTES = 256
PADDING = 0
# Digits, punctuation and control characters carry little language signal, so map them all to a space.
LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class Parser:
    """Suffix automaton for one language, with its sparse transition rows packed into a single array.

    A state is the offset of its row. ``table[state + byte]`` holds ``target << 8 | byte`` if the state has that edge.
    """

    table: np.ndarray
    bits_per_phrase: float

    @classmethod
    def of(cls, sample: Sequence[bytes]) -> Parser:
        """Build a parser from normalised ``sample`` texts."""
        edges = SuffixAutomaton(sample).edges
        offsets = _pack_sparse_rows(edges)
        table = np.full(max(offsets) + 256, -1, np.int32)
        for offset, row in zip(offsets, edges):
            for byte, target in row.items():
                table[offset + byte] = offsets[target] << 8 | byte
        return cls(table, np.log2(256 + sum(map(len, sample))))

    def count_phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of bytes, vectorised across columns. An unknown byte counts as one phrase."""
        root_row = self.table[:256]
        restart_states = np.where(
            root_row & 255 == np.arange(256), root_row >> 8, 0
        ).astype(np.int32)
        state, phrase_counts = np.zeros((2, blocks.shape[1]), np.int32)
        for byte in blocks:
            edge = self.table.take(state + byte)
            extends_phrase = (edge.astype(np.uint8) == byte) & (state != 0)
            state = np.where(extends_phrase, edge >> 8, restart_states.take(byte))
            phrase_counts += ~extends_phrase & (byte != PADDING)
        return phrase_counts


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one parser per language, in alphabetical order."""

    parsers: dict[str, Parser]

    def phrases(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the phrase count for each text (row) and language (column).

        Texts are parsed in blocks of ``BLOCK_BYTES`` so that even a single long text benefits from vectorisation. This
        adds at most one phrase per block, regardless of language.
        """
        padded = [
            text + bytes([PADDING]) * (-len(text) % BLOCK_BYTES)
            for text in normalise(texts)
        ]
        blocks = (
            np.frombuffer(b"".join(padded), np.uint8).reshape(-1, BLOCK_BYTES).T.copy()
        )
        bounds = sizes_to_bounds([len(text) // BLOCK_BYTES for text in padded])
        return np.column_stack(
            [
                group_sums(parser.count_phrases(blocks), bounds)
                for parser in self.parsers.values()
            ]
        )

    def classify(self, texts: list[bytes]) -> ColumnData:
        """Compute the ``language`` and ``language_score`` columns for :func:`detect_language`."""
        if not self.parsers:
            return {
                "language": [UNDETERMINED_LANGUAGE] * len(texts),
                "language_score": np.zeros(len(texts)),
            }
        weights = np.array([parser.bits_per_phrase for parser in self.parsers.values()])
        costs = self.phrases(texts) * (weights / weights.mean())
        odds = np.exp2(costs.min(axis=1, keepdims=True) - costs)
        has_letter = pc.match_substring_regex(
            _to_arrow_strings(texts), LETTER_PATTERN
        ).to_numpy(zero_copy_only=False)
        return {
            "language": np.where(
                has_letter,
                np.array(list(self.parsers))[costs.argmin(axis=1)],
                UNDETERMINED_LANGUAGE,
            ),
            "language_score": has_letter / odds.sum(axis=1),
        }


def fit(
    docs: DataFrame,
    bytes_per_language: int = 131_072,
    max_languages: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and non-null ``lang`` labels of ``docs``.

    Up to ``bytes_per_language`` bytes are sampled per language from all texts that contain a letter. Each parser uses
    about 12 times that much memory. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    labelled = docs.filter(F.col("text").rlike(LETTER_PATTERN)).select(
        F.col("lang").cast("string").alias("label"), "text"
    )
    if docs.agg(F.count_distinct("lang")).first()[0] > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; raise max_languages or clean the labels."
        )
    samples = sample_texts_by_label(labelled, bytes_per_language, seed)
    return LanguageModel(
        {language: Parser.of(normalise(texts)) for language, texts in samples.items()}
    )


def detect_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``language`` and ``language_score`` columns. Reads only ``text``, without truncation.

    The score, from 0 to 1, is the predicted language's normalised likelihood, assuming each extra phrase halves a
    language's likelihood. Ties are broken alphabetically. Null texts and texts without letters get ``und`` with a score
    of 0, as do all texts if the model is empty. Duplicate rows are preserved, and empty input gives empty output.
    """
    return with_struct_fields(
        docs, apply_text_udf(model.classify, "language string, language_score double")
    )


def normalise(texts: Sequence[bytes]) -> list[bytes]:
    """Lower-case the texts and replace every non-letter ASCII character with a space."""
    return [
        text.translate(LETTERS_ONLY_TABLE)
        for text in to_utf8_bytes(pc.utf8_lower(_to_arrow_strings(texts)))
    ]


def _to_arrow_strings(texts: Sequence[bytes]) -> pa.Array:
    """Convert the texts to Arrow strings, dropping any invalid UTF-8 bytes."""
    try:
        return pa.array(texts, pa.large_binary()).cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="ignore") for text in texts], pa.large_string()
        )


def _pack_sparse_rows(rows: list[dict[int, int]]) -> list[int]:
    """Assign each row a unique offset so that no entries collide (row displacement; Tarjan and Yao, 1979)."""
    offsets = []
    used_offsets = set()
    used_slots = set()
    next_offset_by_byte = {}
    max_offset = 0
    for row in rows:
        min_byte = min(row, default=0)
        offset = max(next_offset_by_byte.get(min_byte, 0), max_offset - 16)
        while offset in used_offsets or any(
            offset + byte in used_slots for byte in row
        ):
            offset += 1
        offsets.append(offset)
        used_offsets.add(offset)
        used_slots.update(offset + byte for byte in row)
        next_offset_by_byte[min_byte], max_offset = offset + 1, max(max_offset, offset)
    return offsets
