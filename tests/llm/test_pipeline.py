"""End-to-end tests for the corpus pipeline."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from motelake.llm.corpus import read_table, with_char_count
from motelake.session import written
from tests.comparing import get_broadcast_plans
from tests.llm.building import documents, text, with_conflicting_columns

QUESTION = text(900, 25)
# The insult, surname and email address are synthetic test data.
CLEAN_TEXTS = [text(i, 40) for i in range(90)] + [None, ""]
TOXIC_TEXTS = [f"{text(100 + i, 30)} snarfface" for i in range(30)]
COMMON_WORDS = " ".join(content.split()[0] for content in CLEAN_TEXTS[:29])
SPECIAL_CASE_TEXTS = [
    CLEAN_TEXTS[0],
    CLEAN_TEXTS[1] + " more",
    f"{text(200, 60)} {QUESTION}",
    QUESTION,
    f"{COMMON_WORDS} Quenby kim@example.org",
]


def write_corpus(spark, corpus_dir, texts):
    sources = [("a", "b", "c", None)[i % 4] for i in range(len(texts))]
    docs = with_char_count(
        documents(spark, texts, lang=[None] * len(texts), source=sources)
    )
    with_conflicting_columns(
        docs, "toxicity", "n_words", "sanitised_text", "taken"
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = docs.select(
        "doc_id", F.col("text").contains("snarfface").cast("int").alias("toxic")
    )
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    documents(spark, [QUESTION]).withColumnRenamed("doc_id", "item_id").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_changes_only_its_target_documents(spark, tmp_path):
    corpus_dir = write_corpus(
        spark, tmp_path, CLEAN_TEXTS + TOXIC_TEXTS + SPECIAL_CASE_TEXTS
    )
    docs, changes = read_table(spark, corpus_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, result_df = {row.doc_id: row for row in docs.collect()}, written(
            stage(spark, docs, corpus_dir)
        )
        after = {row.doc_id: row for row in result_df.collect()}
        assert result_df.dtypes == docs.dtypes
        assert all(
            row.n_chars == len(row.text)
            for row in after.values()
            if row.text is not None
        )
        changed_ids = [
            doc_id for doc_id in before if before[doc_id] != after.get(doc_id)
        ]
        changes[name] = {
            doc_id: after[doc_id].text if doc_id in after else "gone"
            for doc_id in changed_ids
        }
        docs = result_df
    assert changes == {
        "toxicity": dict.fromkeys(range(92, 122), "gone"),
        "near_duplicates": {122: "gone", 123: "gone"},
        "decontamination": {124: f"{text(200, 60)} […]", 125: "gone"},
        "personal_data": {126: f"{COMMON_WORDS} [REDACTED] [EMAIL]"},
    }
    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    assert sum(len(row.text.split()) for row in mixed_rows) == pytest.approx(
        1.5 * (90 * 40 + 60 + 31), abs=128
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


def test_mixing_stage_does_not_broadcast_exploded_rows_or_text(spark):
    docs = documents(spark, CLEAN_TEXTS, source=["a", "b"] * 46)
    mixed_df = corpus_pipeline.mix_sources(spark, docs, "")
    assert not [
        plan
        for plan in get_broadcast_plans(mixed_df)
        if "Generate" in plan or "text#" in plan
    ]
