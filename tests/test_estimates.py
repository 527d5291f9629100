"""Tests that approximate statistics match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from scanroom.operators.estimates import QUANTILES
from scanroom.queries import forms, storage
from scanroom.queries.catalog import load_sql
from tests.support.duck import query_duckdb

EXACT_FORM_COUNTS_SQL = """
SELECT grain, period_start, type_id, count(*), count(DISTINCT form_id)
FROM (
    SELECT *, unnest(['day', 'month', 'all']) AS grain,
           unnest([occurred, date_trunc('month', occurred), NULL])::DATE AS period_start
    FROM form_event AS event (form_id, type_id, creator_id, occurred))
WHERE form_id IS NOT NULL AND type_id IS NOT NULL AND occurred IS NOT NULL
GROUP BY ALL
"""
EXACT_WAITS_SQL = f"""
SELECT batch_scanner_name, list(identify_seconds ORDER BY identify_seconds)
FROM ({load_sql("form_turnaround")}) JOIN ({load_sql("shared/batch_forms")}) USING (form_id)
WHERE identify_seconds >= 0
GROUP BY 1
"""
EXACT_SIZES_SQL = f"""
SELECT split_part(parts[-2], '_', 2), list(size_bytes ORDER BY size_bytes)
FROM ({load_sql("shared/entries")})
WHERE area IN ('Batches_PRE_OCR', 'Batches_PRE_OCR_BACKUP')
  AND NOT is_dir AND ends_with(name, '.tif') AND contains(parts[-2], '_')
GROUP BY 1
"""


@pytest.fixture(params=["sample", "awkward"])
def extract(request, samples, awkward_extract):
    return str(samples / "sf0.1") if request.param == "sample" else awkward_extract


def query_exact_rows(extract, statement):
    return list(
        zip(
            *(column.to_pylist() for column in query_duckdb(extract, statement).columns)
        )
    )


def assert_close_in_rank(estimated, groups):
    assert {row[0]: row[1] for row in estimated} == {
        key: len(values) for key, values in groups
    }
    for row in estimated:
        values = dict(groups)[row[0]]
        for name, quantile in QUANTILES.items():
            lower_rank = bisect_left(values, row[name])
            upper_rank = bisect_right(values, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(values) - 0.002
                <= quantile
                <= upper_rank / len(values) + 0.002
            )


def test_distinct_form_counts_are_within_five_percent(spark, extract):
    exact = {
        row[:-1]: row[-1] for row in query_exact_rows(extract, EXACT_FORM_COUNTS_SQL)
    }
    estimated = {
        row[:-1]: row[-1]
        for row in forms.approx_distinct_forms(spark, extract).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_turnaround_quantiles_are_within_rank_error(spark, extract):
    estimated = forms.approx_turnaround_quantiles(spark, extract).collect()
    assert_close_in_rank(estimated, query_exact_rows(extract, EXACT_WAITS_SQL))


def test_size_quantiles_are_within_rank_error(spark, extract):
    estimated = storage.approx_image_size_quantiles(spark, extract).collect()
    groups = query_exact_rows(extract, EXACT_SIZES_SQL)
    assert_close_in_rank(estimated, groups)
    over_limit_counts = {
        kind: sum(size > 8_500_000 for size in sizes) for kind, sizes in groups
    }
    assert {row.kind: row.n_over_limit for row in estimated} == over_limit_counts
