"""Run context, output publishing and failure handling shared by all jobs."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanroom.errors import SettingsError
from scanroom.functions import times
from scanroom.sinks.alerts import add_alerts, record_failure
from scanroom.sinks.output import Draft, Output, Version
from scanroom.sources.tables import Tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Job context: input `tables`, output root `out` and timezone-naive `as_of` timestamp."""

    tables: Tables
    out: str
    as_of: datetime

    def __post_init__(self) -> None:
        if not self.out:
            raise SettingsError("a run needs a place for its output")
        if not isinstance(self.as_of, datetime) or self.as_of.tzinfo:
            raise SettingsError("a run needs a clock: a datetime without a time zone")

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def output(self, job: str) -> Output:
        """Return the output location for a job."""
        return Output(self.spark, f"{self.out}/{job}")

    def alert(self, draft: Draft, alerts: DataFrame, report: str | None = None) -> None:
        """Add alerts to the draft, timestamped with `as_of`, optionally attaching a report."""
        alert_rows = alerts.withColumn("report", F.lit(report)) if report else alerts
        add_alerts(draft, alert_rows, self.as_of)

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add a `run_at` column so readers can identify the rows appended by this run."""
        return df.withColumn("run_at", times.timestamp_ntz_lit(self.as_of))

    def identity(self, input_id: str | None, *settings: object) -> str | None:
        """Return a fingerprint shared only by attempts with the same input, `as_of` and settings.

        `input_id` comes from `Tables.identify`. Returns None if the input is unknown, which
        disables resuming.
        """
        payload = repr((input_id, self.as_of, *settings))
        return input_id and hashlib.sha256(payload.encode()).hexdigest()[:16]

    @contextmanager
    def job(
        self, name: str, resume_as: str | None = None, reports: Iterable[str] = ()
    ) -> Iterator[Draft]:
        """Yield a draft of the job's output, and publish it if the block succeeds.

        On failure, previously published `reports` are withdrawn so they aren't mistaken for
        current results.
        """
        with self.alerting_on_failure(name):
            draft = self.output(name).draft(resume_as)
            try:
                yield draft
            except Exception:
                _withdraw(
                    draft.base, [report for report in reports if report in draft.base]
                )
                raise
            draft.notes["as_of"] = self.as_of.isoformat()
            version = draft.publish()
        log.info(
            "%s published version %d in %s", name, version.number, version.output.path
        )

    @contextmanager
    def alerting_on_failure(self, job: str) -> Iterator[None]:
        """Record a `job_failed` alert if the block raises, then re-raise the exception."""
        try:
            yield
        except Exception as error:
            try:
                record_failure(
                    _build_failure_alert(self.spark, job, error), self.out, self.as_of
                )
            except Exception:
                log.exception("the failure of %s could not be recorded", job)
            raise


def _withdraw(version: Version, report_names: Sequence[str]) -> None:
    if report_names:
        draft = Draft(version)
        draft.withdraw(*report_names)
        draft.publish()


def _build_failure_alert(spark: SparkSession, job: str, error: Exception) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.lit("job_failed").alias("check_name"),
        F.lit(1).alias("n_findings"),
        F.lit(f"The job {job} failed").alias("subject"),
        F.lit(f"{type(error).__name__}: {error}").alias("body"),
    )
