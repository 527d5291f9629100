"""Tests that evaluate the models on held-out data."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from scanroom.models import capacity
from scanroom.plans import scoring
from scanroom.queries import predictions
from scanroom.queries.catalog import load_sql
from tests.support.duck import query_duckdb
from tests.support.rows import ago, batch_row, listing_rows, form, collect_sorted

CUTOFF = ago(days=1)


@pytest.fixture(scope="module")
def extract(samples):
    return str(samples / "sf0.1")


def log_loss(labels, scores):
    return -np.mean(np.log(np.where(labels == 1, scores, 1 - scores)))


def area_under_curve(is_positive, scores):
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (
        scores.rank()[is_positive].sum() / n_positive - (n_positive + 1) / 2
    ) / n_negative


def test_rejection_model_beats_base_rate_baseline(spark, extract):
    scored = predictions.form_rejection_model(spark, extract).toPandas()
    assert scored.score.between(0, 1, inclusive="neither").all()
    base_rate_sql = f"""
        SELECT avg((form_status = 10)::INT) FROM ({load_sql("shared/batch_forms")})
        WHERE form_status IN (8, 10) AND batch_scanned < '{predictions.REJECTION_CUTOFF}'"""
    labelled = scored.dropna()
    baseline = log_loss(
        labelled.label, query_duckdb(extract, base_rate_sql)[0][0].as_py()
    )
    assert log_loss(labelled.label, labelled.score) < 0.8 * baseline


def test_breach_model_beats_document_type_baseline(spark, extract):
    scored = (
        predictions.review_breach_model(spark, extract)
        .toPandas()
        .query("area != 'Work'")
    )
    training_sql = f"""
        SELECT string_split(name, '_')[-1] AS doc_type, area <> 'Release' AS is_breach
        FROM ({load_sql("shared/entries")})
        WHERE area IN ('Release', 'Identified_Breach') AND is_dir AND depth = 1
          AND mtime < '{predictions.BREACH_CUTOFF}'"""
    training_data = query_duckdb(extract, training_sql).to_pandas()
    breach_rates = training_data.groupby("doc_type").is_breach.mean()
    baseline_scores = scored.item_name.str.split("_").str[-1].map(breach_rates)
    is_breach = scored.area != "Release"
    baseline = area_under_curve(
        is_breach, baseline_scores.fillna(training_data.is_breach.mean())
    )
    assert area_under_curve(is_breach, scored.score) > baseline > 0.5


def make_training_tables(training_status, holdout_status):
    """Build rows for 40 training forms and 2 held-out forms; training forms with an issue get `training_status`."""
    training_forms = [
        form(number, 1, training_status if number < 10 else 8) for number in range(40)
    ]
    return {
        "scan_batch": [
            batch_row(1, scanned=ago(days=9)),
            batch_row(2, scanned=CUTOFF, scanner="unseen"),
        ],
        "envelope": [(1, 1), (2, 2)],
        "form": [
            *training_forms,
            form(100, 2, holdout_status),
            form(101, 2, holdout_status),
        ],
        "linked_record": [
            (number, "form_issue", number) for number in [*range(10), 100]
        ],
    }


def test_saved_model_scores_are_independent_of_form_status(spark, run):
    # Once a session has used an Observation, a model that still references the session can't be serialized.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    scores = collect_sorted(
        scoring.score_rejections(run(**make_training_tables(10, 8)), CUTOFF),
        "form_id",
        "score",
    )
    assert dict(scores)[100] > 2 * dict(scores)[101]
    rescored = scoring.score_rejections(
        run(**make_training_tables(8, 10)), CUTOFF, retrain=False
    )
    assert collect_sorted(rescored, "form_id", "score") == scores


def test_scores_default_to_half_for_single_class_training_data(run):
    assert collect_sorted(
        scoring.score_rejections(run(**make_training_tables(8, 10)), CUTOFF), "score"
    ) == [0.5, 0.5]
    listing = listing_rows("Release", "1_A/", mtime=ago(days=9)) + listing_rows(
        "Identified_Breach", "2_A/"
    )
    listing += listing_rows("Work", "3_A/", mtime=ago(days=9))
    scores = scoring.score_breaches(run(file_listing=listing), CUTOFF)
    assert collect_sorted(scores, "item_name", "score") == [("2_A", 0.5), ("3_A", 0.5)]


def test_volume_forecast_beats_daily_mean_baseline(spark, extract):
    forecast = predictions.scan_volume_forecast(spark, extract).toPandas()
    start = f"DATE '{predictions.FORECAST_START}'"
    baseline_sql = f"""
        SELECT batch_scanner_name,
               count(*) / ({start} - min(min(batch_scanned::DATE)) OVER ()) AS flat
        FROM scan_batch
        WHERE batch_scanner_name IS NOT NULL AND batch_scanned < {start}
        GROUP BY batch_scanner_name"""
    joined = forecast.merge(
        query_duckdb(extract, baseline_sql).to_pandas(), how="outer"
    )
    assert set(joined.groupby("batch_scanner_name").predicted.count()) == {14}
    mae = joined[["predicted", "flat"]].sub(joined.actual, axis="index").abs().mean()
    assert mae["predicted"] < 0.8 * mae["flat"]


def test_volume_forecast_learns_weekly_seasonality_without_leakage(tables):
    mondays = [datetime(2024, 1, day, 9) for day in (8, 8, 15, 15, 22, 22)]
    scan_times = [*mondays, *[datetime(2024, 1, 30)] * 9]
    batches = tables(
        scan_batch=[batch_row(n, None, time, "s") for n, time in enumerate(scan_times)]
    )
    forecast = capacity.forecast_volume(batches.scan_batch, date(2024, 1, 29), days=2)
    assert collect_sorted(forecast) == [
        ("s", date(2024, 1, 29), 0, pytest.approx(2)),
        ("s", date(2024, 1, 30), 9, 0),
    ]


def test_processing_time_model_matches_least_squares_fit(spark, extract):
    points_sql = """
        SELECT coalesce(any_value(batch_scanner_name), '?') AS scanner, count(form_id) AS x,
               any_value(date_diff('second', batch_scanned, batch_processed_date)) / 3600 AS y
        FROM scan_batch
        LEFT JOIN envelope ON envelope_batch_id = batch_id
        LEFT JOIN form ON form_envelope_id = envelope_id
        WHERE batch_status_id = 6 AND batch_processed_date >= batch_scanned
        GROUP BY batch_id"""
    model = predictions.processing_time_model(spark, extract).fillna("?")
    fits = {row[0]: row[1:] for row in collect_sorted(model)}
    expected = {
        scanner: (
            pytest.approx((len(group), *np.polyfit(group.x, group.y, 1)[::-1]))
            if group.x.nunique() > 1
            else (len(group), None, None)
        )
        for scanner, group in query_duckdb(extract, points_sql)
        .to_pandas()
        .groupby("scanner")
    }
    assert fits == expected
