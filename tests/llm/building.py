"""Builders for small synthetic text corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ter",
    "su",
    "ban",
    "ri",
    "ö",
    "po",
    "den",
    "ça",
    "vi",
    "gu",
    "shé",
    "no",
    "ul",
)
UPPER_TO_LOWER = {code: code + 32 for code in range(65, 91)}


def random_words(
    seed: int, length: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    """Generate random words. Outputs for different seeds have almost no n-grams in common."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(length)]


def text(seed: int, length: int, syllables: Sequence[str] = SYLLABLES) -> str:
    return " ".join(random_words(seed, length, syllables))


def replace_words(
    words: Sequence[str], positions: Sequence[int], tag: object
) -> list[str]:
    """Replace the words at ``positions`` with tokens that are unique to ``tag`` and the position."""
    return [
        f"new{tag}x{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def tokenize(content: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (content or "").translate(UPPER_TO_LOWER))


def documents(
    spark: SparkSession,
    texts: Sequence,
    ids: Sequence | None = None,
    **extra_columns: Sequence,
) -> DataFrame:
    """Build documents in three partitions, numbered from 0 unless ``ids`` is given. Extra columns are strings."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    }
    columns |= {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_columns}.items()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and temporary columns, plus one with a dotted name."""
    default_names = (
        "key",
        "count",
        "size",
        "row",
        "start",
        "term",
        "label",
        "node",
        "a.b",
    )
    return docs.withColumns({name: F.lit("mine") for name in (*default_names, *names)})


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
