"""Batch and streaming access to the input tables by name."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanroom.sinks.folders import Folder
from scanroom.sinks.output import Version
from scanroom.sources.schemas import SCHEMAS, conform_to_schema, require_columns

# By default a stream ignores files over a week older than the newest, so it can miss restored files.
_MAX_FILE_AGE = "36500d"

_NOT_FOUND_ERRORS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")


class _TableDescriptor:
    """Descriptor that exposes `tables["form"]` as `tables.form`."""

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __get__(self, tables: Tables | None, owner: type) -> DataFrame:
        return self if tables is None else tables[self._name]


class Tables:
    """The input tables, each loaded lazily and validated against its schema on first access."""

    scan_batch = _TableDescriptor()
    envelope = _TableDescriptor()
    form = _TableDescriptor()
    covering_letter = _TableDescriptor()
    form_status_type = _TableDescriptor()
    staff_account = _TableDescriptor()
    form_event = _TableDescriptor()
    batch_event = _TableDescriptor()
    linked_record = _TableDescriptor()
    file_listing = _TableDescriptor()
    file_event = _TableDescriptor()
    review_feed_line = _TableDescriptor()
    batch_label = _TableDescriptor()
    form_sorting = _TableDescriptor()
    batch_metadata = _TableDescriptor()
    resubmitted_listing = _TableDescriptor()

    def __init__(
        self,
        spark: SparkSession,
        load: Callable[[str], DataFrame],
        snapshot: str | None = None,
    ) -> None:
        """`load` maps a table name to a DataFrame; pass `spark.table` to read from a catalog.

        `snapshot` identifies the input: the caller guarantees that the same value always refers to
        the same data. Without it, an interrupted job restarts from the beginning.
        """
        self.spark = spark
        self._load = load
        self._snapshot = snapshot
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(
        cls, spark: SparkSession, snapshot: str | None = None, **dfs: DataFrame
    ) -> Tables:
        """Create `Tables` from existing DataFrames."""
        return cls(spark, dfs.__getitem__, snapshot)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = conform_to_schema(name, self._load(name))
        return self._opened[name]

    def __contains__(self, name: str) -> bool:
        """Return whether the table exists. Raise if it exists but can't be read."""
        try:
            return self[name] is not None
        except LookupError:
            return False
        except AnalysisException as error:
            if error.getCondition() in _NOT_FOUND_ERRORS:
                return False
            raise

    def identify(self, names: Iterable[str]) -> str | None:
        """Return a fingerprint that changes whenever these tables do, or None if unavailable.

        The tables are reloaded on next access, so their data is never older than the fingerprint.
        """
        names = sorted(names)
        self._opened = {
            name: df for name, df in self._opened.items() if name not in names
        }
        description = self._describe(names)
        return description and hashlib.sha256(description.encode()).hexdigest()

    def _describe(self, names: list[str]) -> str | None:
        return self._snapshot

    def publisher(self, name: str) -> Version | None:
        """Return the output version that the table comes from, if a job published it."""
        return None


class _ExtractTables(Tables):
    """Parquet tables, fingerprinted by the path, size and mtime of every file, recursively."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark, lambda name: spark.read.parquet(table_path(folder, name))
        )
        self._folder = folder

    def _describe(self, names: list[str]) -> str:
        extract = Folder(self.spark, self._folder)
        paths = [
            table_path(self._folder, n) for n in names if extract.holds(f"{n}.parquet")
        ]
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return str(files.agg(F.count("*"), digest).first()[:])


class _PublishedTables(Tables):
    """The tables of a published version, fingerprinted by their immutable directories."""

    def __init__(self, version: Version, fallback: Tables | None) -> None:
        self._version = version
        self._fallback = fallback or Tables(version.output.spark, version.read)
        super().__init__(
            version.output.spark,
            lambda name: (
                version.read(name) if name in version else self._fallback[name]
            ),
        )

    def _describe(self, names: list[str]) -> str | None:
        fallback_names = [name for name in names if name not in self._version]
        fallback_id = (
            self._fallback.identify(fallback_names)
            if fallback_names
            else "nothing else"
        )
        return fallback_id and str(
            [
                fallback_id,
                *(self._version.paths(n) for n in names if n not in fallback_names),
            ]
        )

    def publisher(self, name: str) -> Version | None:
        return (
            self._version if name in self._version else self._fallback.publisher(name)
        )


def table_path(folder: str, name: str) -> str:
    """Return a table's path in an extract, which may be a single Parquet file or a directory."""
    return f"{folder}/{name}.parquet"


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Return the tables of a Parquet extract."""
    return _ExtractTables(spark, folder)


def published_tables(version: Version, fallback: Tables | None = None) -> Tables:
    """Return a job's published tables, e.g. a purge's retained rows, with `fallback` for the rest."""
    return _PublishedTables(version, fallback)


def stream_tables(
    spark: SparkSession, folder: str, files_per_increment: int | None = None
) -> Tables:
    """Return the tables of a Parquet extract as streaming DataFrames that pick up new files.

    An explicit schema would read a missing column as nulls, so existing files are validated first.
    """
    extract = Folder(spark, folder)

    def load(name: str) -> DataFrame:
        is_file = extract.holds_file(f"{name}.parquet")
        if is_file or extract.last_name(f"{name}.parquet/[^_.]*"):
            require_columns(name, spark.read.parquet(table_path(folder, name)).columns)
        reader = spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if files_per_increment:
            reader = reader.option("maxFilesPerTrigger", files_per_increment)
        # The file source treats a plain path as a directory, so match a single file with a glob.
        return reader.parquet(table_path(folder, f"{{{name}}}" if is_file else name))

    return Tables(spark, load)
