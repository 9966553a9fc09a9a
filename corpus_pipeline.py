"""Training data pipeline: toxicity filtering, deduplication, decontamination, PII masking and source mixing.

Each stage takes ``(spark, docs, sf_dir)``: the previous stage's output, and the corpus directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motelake.llm import (
    decontamination,
    mixing,
    near_duplicates,
    personal_data,
    queries,
    toxicity,
)
from motelake.llm.corpus import read_table, transform_texts, with_char_count
from motelake.session import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, using a classifier trained on the ``labels`` table."""
    model = queries.fit_toxicity_model(spark, sf_dir)
    return transform_texts(
        docs, lambda texts: toxicity.score(texts, model).filter(F.col("toxicity") < 0.5)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the ``benchmark`` table, and drop documents that are mostly contaminated."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return transform_texts(
        docs,
        lambda texts: decontamination.remove_leaks(
            decontamination.find_leaks(texts, benchmark)
        ),
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that could reveal them in the remaining corpus."""
    return transform_texts(
        docs,
        lambda texts: personal_data.sanitise(texts).withColumn(
            "text", F.col("sanitised_text")
        ),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the standard mix, returning one row per document and epoch with its selected words and target shards."""
    return with_char_count(mixing.apply_mix_plan(docs, queries.plan_standard_mix(docs)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
