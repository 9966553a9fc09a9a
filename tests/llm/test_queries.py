"""Tests for the corpus queries on a recorded dataset, checked against reference SQL or by held-out accuracy."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from motelake.llm import queries, sql
from motelake.llm.corpus import read_table
from tests.comparing import assert_same_rows, data_dir, rows

SQL_BY_QUERY = {
    queries.benchmark_leaks: sql.BENCHMARK_LEAKS,
    queries.near_duplicate_groups: sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query):
    corpus_dir = data_dir("sf0.001")
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
            )
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    result_df = query(spark, corpus_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, rows(expected))


def test_language_prediction_accuracy_on_held_out_documents(spark):
    corpus_dir = data_dir("sf0.01")
    held_out_df = queries.document_languages(spark, corpus_dir).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, corpus_dir, "documents"), "doc_id")
    assert labelled_df.agg(F.expr("avg(int(lang = lang_pred))")).first()[0] > 0.97


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark):
    corpus_dir = data_dir("sf0.1")
    held_out_df = queries.toxicity_scores(spark, corpus_dir).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, corpus_dir, "labels"), "doc_id")
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
