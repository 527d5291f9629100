"""Compare every query with its reference SQL on sample, empty and edge-case tables.

The edge-case tables are planned as if they were large, to also cover the hot-key (skew) plans.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from scanroom.operators.skew import HOT_KEY_SETTING
from scanroom.queries.catalog import get_all_queries, has_sql, load_sql
from tests.support.duck import query_duckdb, assert_same_rows

QUERIES_WITH_SQL = [name for name in get_all_queries() if has_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in get_all_queries() if not has_sql(name)]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def extract(request):
    if request.param == "sample":
        return str(request.getfixturevalue("samples") / "sf0.01")
    return request.getfixturevalue(f"{request.param}_extract")


@pytest.fixture(scope="module")
def results(spark, extract, awkward_extract):
    """Yield result futures by query name. Queries run concurrently, as each uses only one core."""
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.wholeStage", True)
    if extract == awkward_extract:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        session.conf.set("spark.sql.shuffle.partitions", 5)
        session.conf.set(HOT_KEY_SETTING, 3)
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(lambda query=query: query(session, extract).toArrow())
        for name, query in get_all_queries().items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, extract, results):
    assert_same_rows(results[name].result(), query_duckdb(extract, load_sql(name)))


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_is_empty_iff_input_is_empty(
    name, extract, results, empty_extract
):
    assert (results[name].result().num_rows == 0) == (extract == empty_extract)
