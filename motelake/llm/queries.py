"""Queries that run the corpus operators on a directory of ``documents``, ``labels`` and ``benchmark`` Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motelake.llm import (
    credentials,
    decontamination,
    language,
    mixing,
    near_duplicates,
    passages,
    personal_data,
    ppm,
    spans,
    toxicity,
    unigram,
)
from motelake.llm.corpus import left_join_results, assign_fold, read_table, text_hash


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, words covered by benchmark 10-grams, and a hash of the matched item IDs."""
    docs = read_table(spark, data_dir, "documents")
    benchmark_items = read_table(spark, data_dir, "benchmark")
    return decontamination.find_leaks(docs, benchmark_items).select(
        "doc_id",
        "n_words",
        F.col("n_leaked").alias("n_hit"),
        F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"),
        (F.col("n_leaked") > 0).alias("contaminated"),
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier on the ``labels`` table, holding out the first of five folds."""
    labels = read_table(spark, data_dir, "labels").filter(assign_fold(5) != 0)
    return toxicity.fit(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    return toxicity.score(
        read_table(spark, data_dir, "documents"), fit_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        (assign_fold(5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and word unigram models trained on nine of ten folds."""
    docs = read_table(spark, data_dir, "documents")
    train_docs = docs.filter(assign_fold(10) != 0)
    unigram_model = unigram.train(train_docs)
    scores = ppm.score_distinct_texts(docs, ppm.train(train_docs)).join(
        unigram.text_scores(docs, unigram_model), "key"
    )
    return left_join_results(docs, text_hash(), scores, are_rare=False).select(
        "doc_id",
        (assign_fold(10) == 0).alias("held_out"),
        F.col("unigram.events").alias("n_tokens"),
        F.col("unigram.known").alias("n_known"),
        F.lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram.log10_probability").alias("base_score"),
        F.col("ppm.log10_probability").alias("score"),
        "bits_per_byte",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are exact or near duplicates of a passage in an earlier document."""
    deduplicated = passages.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        (F.size("repeated_spans") + F.col("repeated_by") > 0).alias("has_duplicate"),
        "repeated_by",
        F.coalesce(F.length("text") - F.length("deduplicated_text"), F.lit(0))
        .cast("long")
        .alias("n_removed_chars"),
        F.sort_array(F.array_distinct("repeated_spans.origin_id")).alias(
            "origin_doc_ids"
        ),
        F.col("repeated_spans").alias("spans"),
        F.col("deduplicated_text").alias("text"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by its smallest ID, and whether the document is kept."""
    groups = near_duplicates.find_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix 1.5 times the corpus size, cycling the weights 5, 2, 1 over the sources in name order."""
    inventory = mixing.build_inventory(docs)
    source_sizes = inventory.source_sizes
    return mixing.plan_mix(
        inventory,
        mixing.MixConfig(
            dict(zip(source_sizes, cycle([5, 2, 1]))), 1.5 * sum(source_sizes.values())
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document, with its source's size and target."""
    plan = plan_standard_mix(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with the second of three folds held out."""
    docs = read_table(spark, data_dir, "documents")
    return language.detect_language(
        docs, language.fit(docs.filter(assign_fold(3) != 1))
    ).select(
        "doc_id",
        (assign_fold(3) == 1).alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and verdict counts, treating sources as owners and documents as repositories."""
    scanned = credentials.scan(
        read_table(spark, data_dir, "documents"), owner="source", repository="doc_id"
    )

    def count_with_verdict(verdict: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret.verdict == verdict))
            .cast("long")
            .alias(f"n_{verdict}")
        )

    verdict_counts = count_with_verdict("live"), count_with_verdict("example")
    return scanned.select(
        "doc_id",
        *_span_report_columns("secrets", credentials.HIGH_CONFIDENCE_DETECTORS),
        *verdict_counts,
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of each document's PII and of the terms that could re-identify it."""
    sanitised = personal_data.sanitise(read_table(spark, data_dir, "documents"))
    return sanitised.select(
        "doc_id", *_span_report_columns("personal_spans", personal_data.PII_DETECTORS)
    )


def _span_report_columns(
    column_name: str, detectors: Sequence[spans.Detector]
) -> list[Column]:
    """Return span counts per detector, a hash of those spans, and all spans including corpus-derived ones."""
    all_spans = F.col(column_name)
    kinds = [detector.kind for detector in detectors]
    return [
        *(
            F.size(spans.filter_by_kind(all_spans, [kind]))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(spans.format_spans(spans.filter_by_kind(all_spans, kinds)), 256).alias(
            "base_sha256"
        ),
        spans.format_spans(all_spans).alias("spans"),
    ]
