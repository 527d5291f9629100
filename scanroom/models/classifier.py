"""Feature hashing and logistic regression, trained, saved and loaded as a single classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanroom.sinks.folders import Folder
from scanroom.sinks.scratch import scratch_tables

# Hashing keeps the model size fixed regardless of scanner or document type cardinality.
_NUM_HASHED_FEATURES = 1 << 14

_DEFAULT_SCORE = 0.5
_MIN_SCORE = 1e-6
_UNTRAINED_FILE = "untrained"


def _hash_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=features, outputCol="features"
    )
    return hasher.transform(df)


@dataclass(frozen=True)
class Classifier:
    """Predicts a 0/1 `label`. String and boolean features are categorical; nulls are ignored."""

    features: Sequence[str]
    model: LogisticRegressionModel | None

    @classmethod
    def train(
        cls, examples: DataFrame, features: Sequence[str], path: str
    ) -> Classifier:
        """Fit a model on labelled rows and save it to `path`, which must not already exist.

        Duplicate examples are first aggregated into weighted rows, so each optimiser iteration
        scans only the distinct feature combinations instead of the whole table. Unless both
        classes are present, the classifier scores every row 0.5.
        """
        spark = examples.sparkSession
        with scratch_tables(spark) as materialize:
            weighted_df = materialize(
                examples.groupBy("label", *features).agg(F.count("*").alias("weight"))
            )
            has_both_classes, total_weight = weighted_df.agg(
                F.min("label") < F.max("label"), F.sum("weight")
            ).first()
            if has_both_classes:
                # This L2 penalty is a unit normal prior. It keeps rare categories near the base rate.
                regression = LogisticRegression(
                    weightCol="weight",
                    regParam=1 / total_weight,
                    standardization=False,
                    tol=1e-4,
                )
                regression.fit(_hash_features(weighted_df, features)).save(path)
            else:
                Folder(spark, path).create_text(_UNTRAINED_FILE, "")
        # Reload because the fitted model references the SparkSession, which can't be sent to tasks.
        return cls.load(spark, path, features)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: Sequence[str]
    ) -> Classifier:
        """Load a classifier saved by `train`."""
        if Folder(spark, path).holds(_UNTRAINED_FILE):
            return cls(features, None)
        return cls(features, LogisticRegressionModel.load(path))

    def score(self, df: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1, clipped to lie strictly between 0 and 1."""
        if self.model is None:
            return df.withColumn("score", F.lit(_DEFAULT_SCORE))
        probability = vector_to_array(F.col("probability"))[1]
        score = F.least(
            F.greatest(probability, F.lit(_MIN_SCORE)), F.lit(1 - _MIN_SCORE)
        )
        predictions = self.model.transform(_hash_features(df, self.features))
        return predictions.select(*df.columns, score.alias("score"))
