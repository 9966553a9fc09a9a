"""Redact personally identifiable information (PII) and the terms that could re-identify it.

Regex detectors find the protected entities: email and IP addresses, card and phone numbers, and any configured names.
Masking them is not enough if another term in the text, such as a surname or a street, rarely appears without them.
Following Sánchez and Batet ("C-sanitized", 2016), a term's disclosure score is its pointwise mutual information with
the entity divided by the entity's information content, both estimated from corpus-wide document frequencies:

    disclosure = ln(P(entity | term) / P(entity)) / -ln P(entity)

Every entity is scored, even if it appears in only one document. A single co-occurrence is weak evidence, so its
estimate is smoothed: the fraction of the entity's documents that lack the term is added to the term's count. This
lowers the score of a term found in one of an entity's many documents, while a term found in exactly the entity's
documents still discloses it fully.

Everything runs in the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motelake.llm import spans
from motelake.llm.corpus import (
    left_join_results,
    prompt_shuffle_cleanup,
    temp_column_name,
    text_hash,
    text_or_empty,
)
from motelake.llm.spans import Detector, let
from motelake.operators.joins import sized_lookup
from motelake.operators.layout import with_pushdown_barrier
from motelake.session import written

TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
TERM_PATTERN = f"[{TERM_CHARACTERS}]+"
REVEALING_KIND = "revealing"
REDACTION_PLACEHOLDER = "[REDACTED]"
# Prevents floating-point rounding from excluding a term exactly at the threshold.
FLOAT_TOLERANCE = 1e-9


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    return F.length(_extract_digits(value)).between(12, 19) & (
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic backtracking and stack
# overflows in Java's regex engine on very long runs of letters or digits.
PII_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, clue="+"),
)


def stem(term: Column) -> Column:
    """Generalise a term to its first two characters followed by ``*``, like truncating a postcode to its region."""
    return F.concat(F.substring(term, 1, 2), F.lit("*"))


@dataclass(frozen=True)
class RedactionPolicy:
    """The entities to protect and the disclosure threshold to apply.

    A term and an entity co-occur in every document that contains both, regardless of distance. The term is revealing
    if its disclosure score is at least ``max_disclosure``.
    ``names`` lists additional entities, matched case-insensitively as whole words. ``generalise`` maps a lowercased
    term to a broader one, for example through a taxonomy, or to null.
    """

    max_disclosure: float = 0.95
    names: Sequence[str] = ()
    generalise: Callable[[Column], Column] = stem

    def detectors(self) -> tuple[Detector, ...]:
        """Return the detectors for all protected entities."""
        if not self.names:
            return PII_DETECTORS
        names_pattern = "|".join(
            re.escape(name) for name in sorted(self.names, key=len, reverse=True)
        )
        return (
            *PII_DETECTORS,
            Detector(
                "name",
                f"(?iu)(?<![{TERM_CHARACTERS}])(?:{names_pattern})(?![{TERM_CHARACTERS}])",
            ),
        )


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Add or overwrite ``personal_spans`` (kind, start, end, replacement) and ``sanitised_text``.

    Each entity is replaced with its kind, such as ``[EMAIL]``. A revealing term is replaced throughout every document
    that contains its entity and reported with the kind ``revealing``. Its generalisation is used if that is frequent
    enough to stay below the threshold, and ``[REDACTED]`` otherwise. Documents without entities are never modified.

    Null text has no spans and stays null. Texts are not truncated, and spans with the same start follow detector
    order. Duplicate rows count as separate documents and are preserved. Empty input produces empty output.
    """
    with prompt_shuffle_cleanup(docs.sparkSession):
        pii_docs = _holders(docs, policy)
        pairs, scores = _score_cohort_terms(
            docs, pii_docs, _assign_cohorts(pii_docs), policy, only_credible=True
        )
        revealing_terms = written(
            scores.filter(F.col("disclosure") >= policy.max_disclosure)
        )
    replacements_col = temp_column_name()
    replacements_by_text = (
        pairs.join(revealing_terms, ["cohort", "term"])
        .groupBy("key", "term")
        .agg(
            F.when(F.every("can_generalise"), policy.generalise(F.col("term")))
            .otherwise(REDACTION_PLACEHOLDER)
            .alias("by")
        )
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("term", "by"))).alias(replacements_col)
        )
    )
    docs_with_spans = left_join_results(
        docs, text_hash(), replacements_by_text
    ).withColumn(
        "personal_spans", _build_redaction_spans(F.col(replacements_col), policy)
    )
    redacted_text = spans.replace(
        F.col("text"), F.col("personal_spans"), lambda span: span.replacement
    )
    return docs_with_spans.withColumn("sanitised_text", redacted_text).drop(
        replacements_col
    )


def compute_disclosure_scores(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return the disclosure scores used by :func:`sanitise`, for tuning the threshold.

    Each row has a hashed ``entity``, a ``term``, their co-occurrence count (``together``) and their ``disclosure``.
    """
    pii_docs = _holders(docs, policy)
    cohorts = _assign_cohorts(pii_docs)
    _, scores = _score_cohort_terms(
        docs, pii_docs, cohorts, policy, only_credible=False
    )
    return cohorts.join(scores, "cohort").select(
        "entity", "term", "together", "disclosure", "can_generalise"
    )


def _extract_terms() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(TERM_PATTERN), 0)
    )


def _holders(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per ``document`` containing PII, with its text ``key``, hashed ``entities`` and ``terms``."""

    def hash_entity(mention: Column) -> Column:
        normalised = F.when(
            mention.kind.isin("card", "phone"), _extract_digits(mention.value)
        ).otherwise(F.lower(mention.value))
        return F.xxhash64(mention.kind, normalised)

    entities = F.array_distinct(
        F.transform(spans.find_spans(text_or_empty(), policy.detectors()), hash_entity)
    )
    pii_docs = docs.select(
        "text", with_pushdown_barrier(entities).alias("entities")
    ).filter(F.size("entities") > 0)
    document_id = F.monotonically_increasing_id().alias("document")
    return written(
        pii_docs.select(
            document_id,
            text_hash().alias("key"),
            "entities",
            _extract_terms().alias("terms"),
        )
    )


def _assign_cohorts(pii_docs: DataFrame) -> DataFrame:
    """Return each ``entity`` with its document frequency and its ``cohort``, a hash of the set of its documents.

    Entities in a cohort have identical scores, so a long list of addresses is paired with its terms only once.
    """
    mentions = pii_docs.select("document", F.explode("entities").alias("entity"))
    cohort = F.bit_xor(F.xxhash64("document")).alias("cohort")
    return written(
        mentions.groupBy("entity").agg(F.count("*").alias("with_entity"), cohort)
    )


def _score_cohort_terms(
    docs: DataFrame,
    pii_docs: DataFrame,
    cohorts: DataFrame,
    policy: RedactionPolicy,
    only_credible: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the (``cohort``, ``term``) pairs in each document and the scores of the distinct pairs.

    ``only_credible`` prunes terms too frequent to reach the threshold even if all the entity's documents had them.
    """
    num_docs = docs.count()
    term_counts = written(
        docs.select(F.explode(_extract_terms()).alias("term"))
        .groupBy("term")
        .agg(
            F.count("*").alias("with_term"),
            policy.generalise(F.col("term")).alias("broader"),
        )
    )
    # A broader term is at least as frequent as any term it covers, and discloses at most its own information content.
    broader_counts = term_counts.groupBy("broader").agg(
        F.max("with_term").alias("with_broader")
    )
    information_content = F.log(num_docs / F.col("with_entity"))
    max_doc_frequency = F.col("with_entity") * F.exp(
        (1 - policy.max_disclosure) * information_content + FLOAT_TOLERANCE
    )
    cohort = F.struct(
        "cohort",
        "with_entity",
        (max_doc_frequency if only_credible else F.lit(num_docs)).alias("reach"),
    )
    doc_cohorts = (
        pii_docs.select("document", "key", F.explode("entities").alias("entity"))
        .join(cohorts, "entity")
        .groupBy("document", "key")
        .agg(F.collect_set(cohort).alias("cohorts"))
    )
    doc_terms = (
        pii_docs.select("document", F.explode("terms").alias("term"))
        .join(term_counts, "term")
        .groupBy("document")
        .agg(F.collect_list(F.struct("term", "with_term", "broader")).alias("terms"))
    )
    candidate_terms = F.filter("terms", lambda entry: entry.with_term <= F.col("reach"))
    pairs = doc_cohorts.join(doc_terms, "document").select(
        "key", "terms", F.inline("cohorts")
    )
    pairs = written(
        pairs.select("key", "cohort", "with_entity", F.inline(candidate_terms))
    )

    smoothing = F.when(F.col("together") == 1, 1 - 1 / F.col("with_entity")).otherwise(
        0
    )
    mutual_information = information_content + F.log(
        F.col("together") / (F.col("with_term") + smoothing)
    )
    can_generalise = (
        F.log(num_docs / F.col("with_broader"))
        < policy.max_disclosure * information_content
    )
    return pairs, (
        pairs.groupBy("cohort", "term", "with_entity", "with_term", "broader")
        .agg(F.count("*").alias("together"))
        .join(sized_lookup(broader_counts), "broader", "left")
        .select(
            "cohort",
            "term",
            "together",
            F.coalesce(
                F.try_divide(mutual_information, information_content), F.lit(0.0)
            ).alias("disclosure"),
            F.coalesce(can_generalise, F.lit(False)).alias("can_generalise"),
        )
    )


def _build_redaction_spans(replacements: Column, policy: RedactionPolicy) -> Column:
    """Build spans for entity mentions and for terms outside them that appear in the sorted ``replacements``."""

    def lookup_replacement(term: Column) -> Column:
        candidate = F.get(
            replacements,
            spans.bisect_last_at_most(
                replacements, lambda entry: entry.term <= F.lower(term)
            ),
        )
        return let(
            candidate, lambda entry: F.when(entry.term == F.lower(term), entry.by)
        )

    def to_redaction_span(span: Column) -> Column:
        placeholder = F.format_string("[%s]", F.upper(span.kind))
        replacement = F.when(
            span.kind == REVEALING_KIND, lookup_replacement(span.value)
        ).otherwise(placeholder)
        return F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end")),
            replacement.alias("replacement"),
        )

    term_detector = Detector(
        REVEALING_KIND,
        TERM_PATTERN,
        lambda term: lookup_replacement(term).isNotNull(),
        clue=replacements.isNotNull(),
    )
    detected_spans = spans.find_spans(
        text_or_empty(), [*policy.detectors(), term_detector]
    )
    return F.transform(
        let(
            detected_spans,
            lambda bound_spans: spans.drop_nested_spans(
                bound_spans, lambda span: span.kind != REVEALING_KIND
            ),
        ),
        to_redaction_span,
    )
