"""Test every query that has a SQL equivalent against that SQL, on a recorded dataset and an edge-case dataset."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.awkward import write_edge_case_dataset
from tests.comparing import assert_matches_sql, data_dir

PACKAGES = (
    "analytics",
    "ingest",
    "rollups",
    "maintenance",
    "plans",
    "streaming",
    "models",
)


def discover_queries_with_sql() -> dict:
    queries_by_name = {}
    for package in PACKAGES:
        query_module, sql_module = (
            import_module(f"motelake.{package}.{module}")
            for module in ("queries", "sql")
        )
        for name, query in vars(query_module).items():
            if getattr(query, "__module__", None) == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                queries_by_name[name] = (query, getattr(sql_module, name.upper()))
    return queries_by_name


QUERIES = discover_queries_with_sql()


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, str]:
    return {
        "recorded": data_dir("sf0.001"),
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
    }


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Submit the selected queries concurrently up front, since one query on so few rows cannot saturate the cores."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str, dataset: str):
        return QUERIES[name][0](spark.newSession(), folders[dataset]).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["recorded", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, folders, name, dataset):
    assert_matches_sql(
        results[name, dataset].result(), folders[dataset], QUERIES[name][1]
    )
