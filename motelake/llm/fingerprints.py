"""I-Match document fingerprints with randomised lexicons.

The lexicon contains the terms whose inverse document frequency (IDF) lies within a range, which excludes both stop
words and rare noise. A signature is the hash of a text's sorted, distinct lexicon terms (Chowdhury et al., 2002).
Changing one term changes the signature, so random subsets of the lexicon provide additional signatures (Kolcz et al.,
2004). Here the subsets are disjoint and progressively smaller: an edit affects only one of them, and a text of any
length has few terms in some of them, which makes the fraction of matching signatures a graded similarity score.

Everything runs in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motelake.llm.corpus import (
    left_join_results,
    temp_column_name,
    text_hash,
    text_or_empty,
)
from motelake.llm.spans import let
from motelake.session import written

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
SUBSET_SAMPLING_RATE = 0.89
MAX_INLINE_TERMS = 1_000_000


@dataclass(frozen=True)
class Lexicon:
    """A lexicon of ``size`` terms, stored in the ``term`` column as 64-bit hashes computed with ``seed``."""

    terms: DataFrame
    size: int
    seed: int


def build_lexicon(
    docs: DataFrame, min_idf: float = 3.0, max_idf: float = 10.0, seed: int = 0
) -> Lexicon:
    """Build a lexicon of the terms whose IDF over all ``docs`` lies between ``min_idf`` and ``max_idf``.

    IDF is ``ln(documents / documents with the term)``, and a term is a lower-cased run of letters and digits. Every
    row counts as a document, including duplicate, null and empty ones. The defaults keep terms that occur in between
    one in 22,000 and one in 20 documents.
    """
    counts = docs.select(
        F.explode(F.array_distinct(_extract_terms("text"))).alias("term")
    )
    counts = counts.groupBy(_hash_term(F.col("term"), seed).alias("term")).count()
    terms = written(
        counts.filter(
            F.log(docs.count() / F.col("count")).between(min_idf, max_idf)
        ).select("term")
    )
    return Lexicon(terms, terms.count(), seed)


def with_fingerprint(
    docs: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    output_col: str = "fingerprint",
    num_subsets: int = 56,
    inline_terms: int = MAX_INLINE_TERMS,
) -> DataFrame:
    """Add or replace ``output_col`` with the dot-separated signatures for the full lexicon and for each subset.

    A subset containing none of the text's terms gives an empty signature. A text with no lexicon terms uses its own
    hash as its signature, so it matches only exact duplicates. Null is treated as empty, equal texts get equal
    fingerprints, texts are not truncated, and an empty input gives an empty output.

    A lexicon of up to ``inline_terms`` terms (about 12 bytes each) is sent to every task to avoid a shuffle.
    A larger one is joined instead, with the same result.
    """
    terms_col = temp_column_name()
    hashes = F.array_distinct(
        F.transform(
            _extract_terms(text_col), lambda term: _hash_term(term, lexicon.seed)
        )
    )
    if lexicon.size <= inline_terms:
        docs = docs.withColumn(terms_col, _build_hash_table(lexicon)).withColumn(
            terms_col, _filter_known_hashes(F.col(terms_col), hashes)
        )
    else:
        postings = docs.select(
            text_hash(text_col).alias("key"), F.explode(hashes).alias("term")
        )
        matched = postings.join(lexicon.terms, "term", "left_semi")
        docs = left_join_results(
            docs,
            text_hash(text_col),
            matched.groupBy("key").agg(F.collect_set("term").alias(terms_col)),
        )

    def build_fingerprint(terms: Column) -> Column:
        full_signature = F.when(F.size(terms) > 0, F.hex(F.xxhash64(terms))).otherwise(
            F.hex(text_hash(text_col))
        )
        # The hashes are random, so a hash range selects a random subset of the lexicon.
        boundaries = [
            round((2**64 - 1) * SUBSET_SAMPLING_RATE**step) - 2**63
            for step in range(1, num_subsets)
        ]
        ranges = zip([*boundaries, -(2**63)], [2**63 - 1, *boundaries])
        return F.concat_ws(
            ".",
            full_signature,
            *(_compute_signature(terms, low, high) for low, high in ranges),
        )

    return docs.withColumn(
        output_col, F.lower(let(F.sort_array(terms_col), build_fingerprint))
    ).drop(terms_col)


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction (0 to 1) of matching signatures, ignoring those that are empty in both fingerprints."""
    matches = F.zip_with(
        F.split(first, r"\."),
        F.split(second, r"\."),
        lambda a, b: F.when((a != "") | (b != ""), a == b),
    )
    return let(
        F.array_compact(matches),
        lambda non_null: F.size(F.array_remove(non_null, False)) / F.size(non_null),
    )


def _extract_terms(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.lower(text_or_empty(text_col)), F.lit(TERM_PATTERN), 0
    )


def _hash_term(term: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), term)


def _compute_signature(terms: Column, low: int, high: int) -> Column:
    subset = F.filter(terms, lambda term: (term <= high) & (term > low))
    return let(
        subset,
        lambda arr: F.when(
            F.size(arr) > 0, F.right(F.hex(F.xxhash64(arr)), F.lit(8))
        ).otherwise(""),
    )


def _build_hash_table(lexicon: Lexicon) -> Column:
    """Return the lexicon as a scalar hash table shared by all rows: an array of buckets of about eight terms each."""
    num_buckets = lexicon.size // 8 + 1
    buckets = (
        lexicon.terms.select(F.pmod("term", F.lit(num_buckets)).alias("id"), "term")
        .unionByName(
            lexicon.terms.sparkSession.range(num_buckets), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(F.collect_list("term").alias("chain"))
    )
    return written(
        buckets.agg(
            F.sort_array(F.collect_list(F.struct("id", "chain")))["chain"].alias(
                "chains"
            )
        )
    ).scalar()


def _filter_known_hashes(hash_table: Column, hashes: Column) -> Column:
    def filter_hashes(buckets: Column) -> Column:
        return F.filter(
            hashes,
            lambda term: F.array_contains(buckets[F.pmod(term, F.size(buckets))], term),
        )

    return let(hash_table, filter_hashes)
