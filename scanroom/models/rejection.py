"""Features for predicting form rejection, using only data available before QA."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanroom.functions import times
from scanroom.functions.columns import all_not_null
from scanroom.operators.skew import salted_join
from scanroom.operators.workflow import filter_linked_records, with_batch
from scanroom.sources.tables import Tables
from scanroom.vocabulary import (
    FORM_ACCEPTED,
    FORM_ISSUE,
    FORM_REJECTED,
    IMAGE_EXCEPTION,
)

FEATURES = [
    "scanner",
    "has_company",
    "has_barcode_date",
    "months_in_post",
    "issues",
    "exceptions",
]

# Cap the barcode-to-scan delay, since longer delays usually indicate a misread barcode date.
_MAX_DELAY_DAYS = 60


def examples(tables: Tables) -> DataFrame:
    """Return `form_id`, `seen_at`, `FEATURES` and `label` (null if undecided) per scanned form."""

    def count_by_key(source: str, key: str, *output_cols: str) -> DataFrame:
        return (
            filter_linked_records(tables.linked_record, source)
            .groupBy(key)
            .count()
            .toDF(*output_cols)
        )

    issue_counts = count_by_key(FORM_ISSUE, "form_id", "form_id", "n_issues")
    exception_counts = count_by_key(
        IMAGE_EXCEPTION, "image_id", "form_image_id", "n_exceptions"
    )
    status = F.col("form_status")
    delay_days = F.datediff(
        times.to_day("batch_scanned"), times.to_day("form_barcode_date")
    )
    clipped_delay = F.least(F.greatest(delay_days, F.lit(0)), F.lit(_MAX_DELAY_DAYS))
    scanned_forms = with_batch(tables.form, tables).where(all_not_null("batch_scanned"))
    return (
        salted_join(
            scanned_forms, exception_counts, ["form_image_id"], "left", like=tables.form
        )
        .join(issue_counts, "form_id", "left")
        .fillna(0, ["n_issues", "n_exceptions"])
        .select(
            "form_id",
            F.col("batch_scanned").alias("seen_at"),
            F.when(status == FORM_REJECTED, 1)
            .when(status == FORM_ACCEPTED, 0)
            .alias("label"),
            F.lower(F.trim("batch_scanner_name")).alias("scanner"),
            all_not_null("form_incorporation_number").alias("has_company"),
            all_not_null("form_barcode_date").alias("has_barcode_date"),
            (clipped_delay / 30).alias("months_in_post"),
            F.log1p("n_issues").alias("issues"),
            F.log1p("n_exceptions").alias("exceptions"),
        )
    )
