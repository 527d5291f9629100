"""Jobs that train a classifier on historical data, save it, and score newer records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanroom.functions import times
from scanroom.models import breach, rejection
from scanroom.models.classifier import Classifier
from scanroom.plans.run import Run
from scanroom.sinks.output import Draft


def _is_training(cutoff: datetime) -> Column:
    return F.col("label").isNotNull() & (
        F.col("seen_at") < times.timestamp_ntz_lit(cutoff)
    )


def _load_or_train_model(
    draft: Draft, train_df: DataFrame, feature_cols: Sequence[str], retrain: bool
) -> Classifier:
    if retrain:
        return Classifier.train(train_df, feature_cols, draft.reserve("model"))
    return Classifier.load(
        train_df.sparkSession, *draft.base.paths("model"), feature_cols
    )


def score_rejections(run: Run, cutoff: datetime, retrain: bool = True) -> DataFrame:
    """Score the rejection risk of forms scanned at or after `cutoff`.

    Trains on labelled forms scanned before `cutoff`, or loads the saved model if `retrain` is False.
    """
    with run.job("rejection-model") as draft:
        forms = rejection.examples(run.tables)
        model = _load_or_train_model(
            draft, forms.where(_is_training(cutoff)), rejection.FEATURES, retrain
        )
        predictions = model.score(
            forms.where(F.col("seen_at") >= times.timestamp_ntz_lit(cutoff))
        )
        scores = draft.write("scores", predictions.select("form_id", "label", "score"))
    return scores


def score_breaches(run: Run, cutoff: datetime, retrain: bool = True) -> DataFrame:
    """Score the breach risk of review items not completed before `cutoff`.

    Trains on the remaining items, or loads the saved model if `retrain` is False.
    """
    with run.job("breach-model") as draft:
        items = breach.build_examples(run.tables.file_listing)
        model = _load_or_train_model(
            draft, items.where(_is_training(cutoff)), breach.FEATURES, retrain
        )
        predictions = model.score(items.where(~_is_training(cutoff)))
        scores = draft.write("scores", predictions.select("area", "item_name", "score"))
    return scores
