"""CLI subcommands: their options and the jobs they dispatch to."""

from __future__ import annotations

import json
from argparse import ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime, timedelta
from itertools import chain
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from scanroom.errors import SettingsError
from scanroom.functions.times import Period
from scanroom.operators import health
from scanroom.operators.loading import QUIET_TIME
from scanroom.operators.purge import STANDARD_RETENTION, RetentionPolicy
from scanroom.operators.reports import QA_COHORT_LAGS
from scanroom.operators.routing import STANDARD_ROUTING, RoutingPolicy
from scanroom.operators.schedules import VERSION_LIMIT
from scanroom.plans import (
    checks,
    clear_down,
    daily_counts,
    event_store,
    ingest,
    intake,
    loading,
    purge,
    reports,
    review,
    routing,
    schedules,
    scoring,
)
from scanroom.plans.run import Run
from scanroom.queries.catalog import get_all_queries, run_query
from scanroom.sinks.alerts import read_alerts
from scanroom.sinks.output import iter_report_lines
from scanroom.sources.database import Database
from scanroom.sources.schemas import EVENT_TABLES, SCHEMAS
from scanroom.sources.tables import stream_tables
from scanroom.streaming import files, forms
from scanroom.streaming.review import review_queue
from scanroom.vocabulary import BATCH_NOT_LOADED, FORM_HELD, SITE_SCANNERS, STORAGE_TEAM

Option = tuple[str, dict[str, Any]]
Action = Callable[[Run, Namespace], DataFrame | None]


@dataclass(frozen=True)
class Command:
    """A subcommand. Its `action` is called with the run and the parsed settings."""

    name: str
    summary: str
    options: Sequence[Option]
    action: Action


COMMANDS: list[Command] = []


def _register_command(name: str, *options: Option) -> Callable[[Action], Action]:
    def register(action: Action) -> Action:
        COMMANDS.append(Command(name, action.__doc__, options, action))
        return action

    return register


def _option(flag: str, help_text: str, **kwargs: Any) -> Option:
    default_suffix = " (default: %(default)s)" if "default" in kwargs else ""
    return flag, {"help": help_text + default_suffix, **kwargs}


def _int_option(flag: str, help_text: str, default: int) -> Option:
    return _option(flag, help_text, type=int, default=default, metavar="N")


def _bool_option(flag: str, help_text: str, default: bool = False) -> Option:
    return _option(flag, help_text, action=BooleanOptionalAction, default=default)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    if not key or not value:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _require_data_dir(settings: Namespace) -> str:
    if not settings.data:
        raise SettingsError(f"{settings.command.name} needs --data")
    return settings.data


_ROUTING_OPTIONS = (
    _bool_option("--bypass-ocr", "send everything around OCR"),
    _bool_option(
        "--allow-batch-bypass", "let a batch with a very long document skip OCR"
    ),
    _bool_option(
        "--allow-doc-bypass", "let a document with a very large image skip OCR", True
    ),
    _bool_option("--load-balance", "use the shallower OCR queue", True),
    _int_option(
        "--max-pages", "the longest document for OCR", STANDARD_ROUTING.max_pages
    ),
    _int_option(
        "--max-image-bytes",
        "the largest image for OCR",
        STANDARD_ROUTING.max_image_bytes,
    ),
    _int_option(
        "--queue-limit", "alert if both queues are deeper", STANDARD_ROUTING.queue_limit
    ),
)
_RETENTION_DAYS_OPTION = _int_option(
    "--days", "how long finished batches are kept", STANDARD_RETENTION.days
)
_LOG_DAYS_OPTION = _option(
    "--log-days", "days to keep logs; needed to clear them", type=int, metavar="N"
)
_MAX_FILES_OPTION = _option(
    "--files", "the most files per increment", type=int, metavar="N"
)

_SCORERS = {"rejections": scoring.score_rejections, "breaches": scoring.score_breaches}
_STREAMS = {
    "review-queue": review_queue,
    "hung-batches": files.hung_batches,
    "area-depths": files.area_depths,
    "daily-counts": forms.daily_counts,
    "qa-matches": forms.qa_matches,
    "form-states": forms.form_states,
}


def _build_routing_policy(settings: Namespace) -> RoutingPolicy:
    return RoutingPolicy(
        **{name: getattr(settings, name) for name in asdict(STANDARD_ROUTING)}
    )


@_register_command(
    "extract-database",
    _option("url", "the JDBC address"),
    _option(
        "--jdbc-options", "a JSON file with the user, password and the like", type=Path
    ),
    _option(
        "--source",
        "TABLE=NAME where the database has another name",
        type=_parse_key_value,
        nargs="+",
    ),
    _option("--snapshot-clause", "SQL after a table's name that pins one moment"),
    _bool_option(
        "--unchanging",
        "all connections see the same rows anyway, as in a read-only copy",
    ),
    _int_option(
        "--connections", "the most connections per table", Database.max_connections
    ),
)
def _extract_database(run: Run, settings: Namespace) -> DataFrame:
    """Extract the workflow tables from the live database."""
    database = Database(
        settings.url,
        options=(
            json.loads(settings.jdbc_options.read_text())
            if settings.jdbc_options
            else {}
        ),
        sources=dict(settings.source or []),
        snapshot_clause=settings.snapshot_clause or "",
        is_unchanging=settings.unchanging,
        max_connections=settings.connections,
    )
    return ingest.extract_database(run, database)


@_register_command(
    "ingest-export",
    _option(
        "table", "the table that was exported", choices=list(SCHEMAS), metavar="TABLE"
    ),
    _option("path", "the export's file or folder"),
    _bool_option(
        "--multi-line", "values may hold line feeds, so files can't be split", True
    ),
)
def _ingest_export(run: Run, settings: Namespace) -> DataFrame:
    """Ingest a CSV export, quarantining rows with invalid values."""
    return ingest.ingest_export(run, settings.path, settings.table, settings.multi_line)


@_register_command(
    "ingest-feed", _option("path", "the folder of the hourly review lists")
)
def _ingest_feed(run: Run, settings: Namespace) -> DataFrame:
    """Ingest the review lists as numbered feed lines."""
    return ingest.ingest_feed(run, settings.path)


@_register_command("ingest-metadata")
def _ingest_metadata(run: Run, settings: Namespace) -> DataFrame:
    """Ingest batch XML metadata, quarantining malformed files."""
    return ingest.ingest_metadata(run)


@_register_command(
    "store-events",
    _option("delivery", "a name by which a replay is recognised"),
    _option(
        "--table",
        "the delivered tables",
        choices=EVENT_TABLES,
        nargs="+",
        default=EVENT_TABLES,
    ),
)
def _store_events(run: Run, settings: Namespace) -> DataFrame:
    """Add a delivery of events to the date-partitioned history tables."""
    event_store.store_delivery(run, settings.delivery, settings.table)
    return event_store.describe_store(run)


@_register_command(
    "list-files",
    _option(
        "roots",
        "each area's folder",
        type=_parse_key_value,
        nargs="+",
        metavar="AREA=PATH",
    ),
)
def _list_files(run: Run, settings: Namespace) -> DataFrame:
    """Recursively list live directories as input for the file jobs."""
    return ingest.list_files(run, dict(settings.roots))


@_register_command(
    "report-scans",
    _option(
        "--site",
        "the sites",
        choices=list(SITE_SCANNERS),
        nargs="+",
        default=["cardiff"],
    ),
    _option("--scanner", "these scanners instead of a site's", nargs="+"),
)
def _report_scans(run: Run, settings: Namespace) -> DataFrame:
    """Report the batches scanned in the last 24 hours."""
    return reports.report_site_scans(run, settings.site, settings.scanner or ())


@_register_command(
    "report-identification",
    _option(
        "--period",
        "what to count",
        choices=reports.IDENTIFICATION_PERIODS,
        default="daily",
    ),
)
def _report_identification(run: Run, settings: Namespace) -> DataFrame:
    """Report identifications per user for the previous day or month."""
    return reports.report_identifications(run, settings.period)


@_register_command(
    "report-storage",
    _option(
        "--account", "the team's account ids", type=int, nargs="+", default=STORAGE_TEAM
    ),
)
def _report_storage(run: Run, settings: Namespace) -> DataFrame:
    """Report the batches that the storage team stored yesterday."""
    return reports.report_storage(run, settings.account)


@_register_command(
    "report-qa",
    _option(
        "--cohort", "the cohorts", choices=QA_COHORT_LAGS, nargs="+", default=["weekly"]
    ),
)
def _report_qa(run: Run, settings: Namespace) -> DataFrame:
    """Report each checker's outcomes on the forms sent to QA 7 or 31 days ago."""
    return reports.report_qa_cohorts(run, settings.cohort)


@_register_command(
    "report-status",
    _option("--status", "the form statuses", type=int, nargs="+", default=[FORM_HELD]),
)
def _report_status(run: Run, settings: Namespace) -> DataFrame:
    """Export the barcodes of held forms."""
    return reports.export_status_snapshot(run, settings.status)


@_register_command(
    "backfill-qa",
    _option(
        "--since", "replace only the days from this one on", type=date.fromisoformat
    ),
)
def _backfill_qa(run: Run, settings: Namespace) -> DataFrame:
    """Backfill QA statistics for past cohort dates."""
    period = Period(settings.since, run.as_of.date()) if settings.since else None
    return reports.backfill_qa_cohorts(run, period)


@_register_command(
    "merge-counts", _option("delivery", "a name by which a replay is recognised")
)
def _merge_counts(run: Run, settings: Namespace) -> DataFrame:
    """Merge a delivery of form events into the stored daily counts."""
    daily_counts.merge_delivery(run, settings.delivery)
    return daily_counts.read_counts(run)


@_register_command(
    "check-stale",
    _option("status", "the batch status to look for", type=int),
    _int_option(
        "--days", "how long after scanning a batch is stale", health.STALE_DAYS
    ),
)
def _check_stale(run: Run, settings: Namespace) -> DataFrame:
    """Alert on batches that are still in the given status long after scanning."""
    return checks.stale_batches(run, settings.status, settings.days)


@_register_command("check-workflow")
def _check_workflow(run: Run, settings: Namespace) -> DataFrame:
    """Alert on forms in an invalid status and on unprocessed batch folders."""
    return checks.workflow_health(run)


@_register_command(
    "check-hung",
    _int_option(
        "--minutes", "the longest wait", health.HUNG_THRESHOLD // timedelta(minutes=1)
    ),
)
def _check_hung(run: Run, settings: Namespace) -> DataFrame:
    """Alert on page indexes that have waited too long for the loader."""
    return checks.hung_batches(run, timedelta(minutes=settings.minutes))


@_register_command(
    "check-backlog",
    _int_option("--limit", "the most that may wait", health.BACKLOG_LIMIT),
)
def _check_backlog(run: Run, settings: Namespace) -> DataFrame:
    """Alert when the loader's batch backlog exceeds the limit."""
    return checks.check_backlog(run, settings.limit)


@_register_command(
    "check-all",
    _int_option("--stale-status", "the status of stale batches", BATCH_NOT_LOADED),
)
def _check_all(run: Run, settings: Namespace) -> DataFrame:
    """Run all health checks with the same as-of time."""
    return checks.all_checks(run, settings.stale_status)


@_register_command("check-integrity")
def _check_integrity(run: Run, settings: Namespace) -> DataFrame:
    """Find orphaned foreign keys."""
    return checks.check_integrity(run)


@_register_command("check-collisions", *_ROUTING_OPTIONS)
def _check_collisions(run: Run, settings: Namespace) -> DataFrame:
    """Find the files that routing the ready batches would overwrite."""
    return routing.check_collisions(run, _build_routing_policy(settings))


@_register_command("route", *_ROUTING_OPTIONS)
def _route(run: Run, settings: Namespace) -> DataFrame:
    """Plan the backup and file moves for newly scanned batches."""
    return routing.route_batches(run, _build_routing_policy(settings))


@_register_command(
    "load",
    _option(
        "--first-id",
        "the lowest id; needed without workflow tables",
        type=int,
        metavar="N",
    ),
    _int_option(
        "--quiet-seconds", "how long a batch must lie unchanged", QUIET_TIME.seconds
    ),
)
def _load(run: Run, settings: Namespace) -> DataFrame:
    """Load batch folders into the workflow tables once their quiet period has elapsed."""
    return loading.load_batches(
        run, settings.first_id, timedelta(seconds=settings.quiet_seconds)
    )


@_register_command(
    "intake",
    *_ROUTING_OPTIONS,
    _bool_option("--status", "only print which steps of this run have finished"),
)
def _intake(run: Run, settings: Namespace) -> DataFrame | None:
    """Retry, load, route and clean up batches, then publish the updated listing and tables."""
    if settings.status:
        print(json.dumps(intake.get_cycle_status(run, _build_routing_policy(settings))))
        return None
    return intake.run_cycle(run, _build_routing_policy(settings))


@_register_command("purge-linked", _RETENTION_DAYS_OPTION)
def _purge_linked(run: Run, settings: Namespace) -> None:
    """Purge rows past retention from the seven separate linked tables and publish the result."""
    purge.purge_linked_tables(run, RetentionPolicy(days=settings.days))


@_register_command(
    "purge",
    _RETENTION_DAYS_OPTION,
    _option(
        "--nights",
        "catch up on the last so many nights, in order",
        type=int,
        metavar="N",
    ),
    _bool_option(
        "--protect-images", "keep due batches whose images a remaining batch needs"
    ),
    _bool_option(
        "--separate-links", "read and publish the seven linked tables one by one"
    ),
)
def _purge(run: Run, settings: Namespace) -> DataFrame:
    """Purge batches past retention from the workflow tables and publish the result."""
    purge_args = (
        RetentionPolicy(days=settings.days),
        settings.protect_images,
        settings.separate_links,
    )
    if settings.nights is None:
        return purge.run_purge(run, *purge_args)
    return purge.backfill_purges(run, settings.nights, *purge_args)


@_register_command(
    "clear-down",
    _option("job", "what to clear", choices=clear_down.ALL_JOBS),
    _LOG_DAYS_OPTION,
)
def _clear_down(run: Run, settings: Namespace) -> DataFrame:
    """List the files eligible for deletion under one retention rule."""
    return clear_down.run_clear_down(run, settings.job, settings.log_days)


@_register_command(
    "clear-down-nightly",
    _option("--job", "only these jobs", choices=clear_down.ALL_JOBS, nargs="+"),
    _LOG_DAYS_OPTION,
    _bool_option("--status", "only print which jobs of this run have finished"),
)
def _clear_down_nightly(run: Run, settings: Namespace) -> DataFrame | None:
    """Run the clear-down jobs on one file listing and publish the remaining entries."""
    if settings.status:
        print(json.dumps(clear_down.get_nightly_status(run, settings.log_days)))
        return None
    return clear_down.run_nightly(
        run, settings.log_days, settings.job or clear_down.ALL_JOBS
    )


@_register_command("review-select")
def _review_select(run: Run, settings: Namespace) -> DataFrame:
    """Select the forms that need review and publish them as a feed."""
    return review.publish_feed(run)


@_register_command("review-queue")
def _review_queue(run: Run, settings: Namespace) -> DataFrame:
    """Queue the feed's unseen forms and plan their image copies."""
    return review.queue_items(run)


@_register_command("review-ledger")
def _review_ledger(run: Run, settings: Namespace) -> DataFrame:
    """Record the feed's forms as seen without queueing them."""
    return review.merge_ledger(run)


@_register_command(
    "track-schedules",
    _int_option("--limit", "the versions kept per owner", VERSION_LIMIT),
)
def _track_schedules(run: Run, settings: Namespace) -> DataFrame:
    """Save new or changed schedules and alert on each change."""
    return schedules.track_changes(run, settings.limit)


@_register_command("diff-schedules")
def _diff_schedules(run: Run, settings: Namespace) -> DataFrame:
    """Alert on the lines removed, added or moved since each schedule was last saved."""
    return schedules.report_edits(run)


@_register_command(
    "score",
    _option("model", "what to predict", choices=_SCORERS),
    _option(
        "cutoff",
        "train before this time and score from it on",
        type=datetime.fromisoformat,
    ),
    _bool_option("--retrain", "train anew rather than use the stored model", True),
)
def _score(run: Run, settings: Namespace) -> DataFrame:
    """Score forms for rejection risk or review items for breach risk."""
    return _SCORERS[settings.model](run, settings.cutoff, settings.retrain)


@_register_command(
    "stream", _option("stream", "what to keep", choices=_STREAMS), _MAX_FILES_OPTION
)
def _stream(run: Run, settings: Namespace) -> DataFrame:
    """Incrementally update a stream's output table from new files in --data."""
    streams = stream_tables(run.spark, _require_data_dir(settings), settings.files)
    return _STREAMS[settings.stream](run, streams)


@_register_command("stream-routes", *_ROUTING_OPTIONS, _MAX_FILES_OPTION)
def _stream_routes(run: Run, settings: Namespace) -> DataFrame:
    """Route documents from batches whose scanned markers have arrived in --data."""
    streams = stream_tables(run.spark, _require_data_dir(settings), settings.files)
    return files.document_routes(run, streams, _build_routing_policy(settings))


@_register_command(
    "query",
    _option("name", "one of: %(choices)s", choices=get_all_queries(), metavar="NAME"),
)
def _query(run: Run, settings: Namespace) -> DataFrame:
    """Run a named query on --data and publish the result under the query name."""
    with run.job(settings.name) as draft:
        result_df = run_query(
            settings.name, run.spark, _require_data_dir(settings), run.as_of
        )
        written_df = draft.write("rows", result_df)
    return written_df


@_register_command(
    "print",
    _option("job", "the job's folder under --out"),
    _option(
        "name",
        "a report or table; without it, all that is published is listed",
        nargs="?",
    ),
)
def _print(run: Run, settings: Namespace) -> None:
    """Print a published report, a table as JSON lines, or a job's output paths."""
    version = run.output(settings.job).current()
    if settings.name is None:
        lines = (
            f"{name}\t{path}" for name in version.stored for path in version.paths(name)
        )
    elif version.is_report(settings.name):
        lines = iter_report_lines(run.spark, *version.paths(settings.name))
    else:
        lines = version.read(settings.name).toJSON().toLocalIterator()
    for line in lines:
        print(line)


@_register_command("print-alerts")
def _print_alerts(run: Run, settings: Namespace) -> None:
    """Print the alerts for the as-of date with their attached reports."""
    alerts_df = read_alerts(run.spark, run.out, run.as_of.date())
    for alert in alerts_df.orderBy(
        "raised_at", "check_name", "subject"
    ).toLocalIterator():
        print(f"{alert.raised_at} {alert.check_name}: {alert.subject}")
        report_lines = (
            iter_report_lines(run.spark, alert.report) if alert.report else ()
        )
        for line in chain((alert.body or "").splitlines(), report_lines):
            print(f"    {line}")


@_register_command("print-superseded", _option("job", "the job's folder under --out"))
def _print_superseded(run: Run, settings: Namespace) -> None:
    """Print the directories of a job's old versions and abandoned runs, which can be deleted."""
    for path in run.output(settings.job).superseded():
        print(path)
