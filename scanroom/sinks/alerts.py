"""Alert storage for all jobs. Delivery is left to downstream consumers of these tables.

A job's alerts are one of its published tables, so they are committed atomically with its results.
Only job failure alerts are written separately, since a failed job publishes nothing.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanroom.functions import times
from scanroom.sinks.folders import Folder
from scanroom.sinks.output import Draft, Output

ALERTS = "alerts"

_FAILURES = "failures"
_COLUMNS = {
    "raised_at": "timestamp_ntz",
    "check_name": "string",
    "n_findings": "bigint",
    "subject": "string",
    "body": "string",
    "report": "string",
}


def _conform_to_alert_schema(alerts: DataFrame, raised_at: datetime) -> DataFrame:
    columns = {name: F.col(name) for name in alerts.columns} | {
        "raised_at": times.timestamp_ntz_lit(raised_at)
    }
    return alerts.select(
        *(
            columns.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in _COLUMNS.items()
        )
    )


def add_alerts(draft: Draft, alerts: DataFrame, raised_at: datetime) -> None:
    """Append alerts to a draft.

    `alerts` has the columns `check_name`, `n_findings`, `subject`, and optionally `body` or
    `report`. A list of findings can be arbitrarily long, so it is attached by reference: `report`
    is the path of its text report. Reruns with the same `raised_at` don't add duplicate alerts.
    """
    new_alerts = _conform_to_alert_schema(alerts, raised_at)
    if ALERTS in draft:
        existing = draft.read(ALERTS).where(
            F.col("raised_at") == times.timestamp_ntz_lit(raised_at)
        )
        new_alerts = new_alerts.join(
            existing, ["check_name", "subject"], "left_anti"
        ).select(*_COLUMNS)
    draft.append(ALERTS, new_alerts)


def record_failure(alert: DataFrame, output_root: str, raised_at: datetime) -> None:
    """Write a failure alert immediately, to a unique folder so concurrent failures don't collide."""
    folder = f"{output_root}/{_FAILURES}/{raised_at:%Y-%m-%d/%H%M%S}-{uuid4().hex}"
    _conform_to_alert_schema(alert, raised_at).write.parquet(folder)


def read_alerts(
    spark: SparkSession, output_root: str, day: date | None = None
) -> DataFrame:
    """Read all alerts under an output root, optionally filtered to one day."""
    root = Folder(spark, output_root)
    failures_dir = f"{_FAILURES}/{day or ''}"
    schema = ", ".join(map(" ".join, _COLUMNS.items()))
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    tables = [
        reader.parquet(*[f"{output_root}/{failures_dir}"] * root.holds(failures_dir))
    ]
    versions = (
        Output(spark, f"{output_root}/{job}").current() for job in root.names("*")
    )
    tables += [version.read(ALERTS) for version in versions if ALERTS in version]
    alerts = reduce(DataFrame.union, tables)
    return alerts.where(times.to_day("raised_at") == day) if day else alerts
