"""Helpers for building input rows and collecting results.

Rows are tuples in schema column order. Omitted trailing columns default to null.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from scanroom.sinks.alerts import read_alerts
from scanroom.sinks.output import iter_report_lines
from scanroom.sources.schemas import SCHEMAS
from scanroom.sources.tables import Tables, table_path

NOW = datetime(2024, 2, 15, 12)
TICK = timedelta(microseconds=1)


def ago(**duration):
    return NOW - timedelta(**duration)


def batch_row(
    batch_id, name=None, scanned=None, scanner=None, status=None, processed=None
):
    return (batch_id, name, scanned, None, scanner, status, processed)


def form(
    form_id,
    envelope_id=None,
    status=None,
    image=None,
    barcode=None,
    form_date=None,
    company=None,
):
    return (form_id, envelope_id, status, image, barcode, form_date, company)


def event_row(form_id, type_id, occurred_at, creator=1, recorded=NOW):
    return (form_id, type_id, creator, occurred_at, recorded)


def listing_row(area, path, size=1, mtime=NOW, text=None):
    """Build a file listing row. A trailing slash in the path marks a directory."""
    is_dir = path.endswith("/")
    return (area, path.removesuffix("/"), is_dir, 4096 if is_dir else size, mtime, text)


def listing_rows(area, *paths, **kwargs):
    return [listing_row(area, path, **kwargs) for path in paths]


def arrow_table(name, rows):
    schema = to_arrow_schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_tables(spark, snapshot=None, **rows):
    """Build Tables from rows. An exception passed instead of rows is raised on table load."""

    def load(name):
        if isinstance(rows.get(name), Exception):
            raise rows[name]
        return spark.createDataFrame(
            arrow_table(name, rows.get(name, [])), SCHEMAS[name]
        )

    return Tables(spark, load, snapshot)


def write_extract(folder, **rows):
    """Write one Parquet file per table, skipping tables set to None, and return the folder."""
    folder.mkdir(exist_ok=True)
    for name, table_rows in {**dict.fromkeys(SCHEMAS, []), **rows}.items():
        if table_rows is not None:
            table = arrow_table(name, table_rows)
            pq.write_table(table, table_path(folder, name), row_group_size=2000)
    return str(folder)


def append_table_file(folder, name, rows, partition=""):
    """Append a Parquet part file to a table directory or one of its partitions."""
    target_dir = Path(table_path(folder, name), partition)
    target_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows),
        target_dir / f"part-{len(list(target_dir.iterdir()))}.parquet",
    )


def collect_sorted(df, *columns):
    """Collect rows sorted with nulls first, as tuples or as scalars for a single column."""
    selected_df = df.select(*columns) if columns else df
    rows = sorted(
        selected_df.collect(),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def collect_published(run, job, name, *columns):
    return collect_sorted(run.output(job).current().read(name), *columns)


def report(run, job, name="report"):
    return list(iter_report_lines(run.spark, *run.output(job).current().paths(name)))


def collect_alerts(run, *columns):
    return collect_sorted(
        read_alerts(run.spark, run.out), *(columns or ["check_name", "n_findings"])
    )
