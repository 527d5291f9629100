"""Atomic publishing of a job's tables and reports as plain Parquet and text files.

A job writes to new folders and then commits a small, numbered manifest that lists them:

    <output>/versions/0000000007.json
    <output>/data/<table>-7-<unique id>/part-...
    <output>/data/<table>/write=7-<unique id>/<column>=<value>/part-...

Readers use the latest manifest, so they see all of a run or none of it, and a failed run leaves
the previous result in place. Nothing is ever overwritten or deleted. Spark's overwrite mode can't
guarantee this: it deletes the old files first and covers only one table at a time.
"""

from __future__ import annotations

import json
import posixpath
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import groupby
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scanroom.sinks.folders import Folder

# After this many incremental writes to a table or partition, their folders are compacted into one.
MAX_FOLDERS = 32

_VERSION_SUFFIX_PATTERN = re.compile(r"[-=]([0-9]+)-[0-9a-f]{32}$")


@dataclass(frozen=True)
class StoredTable:
    """A manifest entry listing a table's folders, oldest first.

    If `keys` is set, rows in later folders replace earlier rows with the same key. A folder that
    starts with `..` references data published by another job under the same output root.
    """

    folders: Sequence[str]
    schema: Mapping[str, Any] | None = None
    format: str = "parquet"
    keys: Sequence[str] = ()
    n_merged: int = 0
    partition_by: str | None = None


class Output:
    """A job's versioned output location. Supports one writer at a time and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    @property
    def path(self) -> str:
        return self.folder.path

    def current(self) -> Version:
        """Return the latest published version, or an empty version 0 if there is none."""
        latest_manifest = self.folder.last_name("versions/*.json")
        if not latest_manifest:
            return Version(self)
        content = self.folder.read_text(f"versions/{latest_manifest}")
        return Version(
            self, int(latest_manifest.removesuffix(".json")), *_parse_manifest(content)
        )

    def draft(self, resume_as: str | None = None) -> Draft:
        """Start a draft of the next version.

        Attempts at the same version with the same `resume_as` reuse completed `write_once` and
        `do_once` results.
        """
        return Draft(self.current(), resume_as)

    def superseded(self) -> list[str]:
        """List the paths left by earlier versions and abandoned drafts, for external cleanup.

        Excludes folders referenced by any job's current version, and those of a draft that can
        still be published.
        """
        root = Folder(self.spark, posixpath.dirname(self.path))
        current_number = self.current().number
        versions = (
            Output(self.spark, f"{root.path}/{job}").current()
            for job in root.names("*")
        )
        referenced = {
            path
            for version in versions
            for name in version.stored
            for path in version.paths(name)
        }
        referenced_parents = set(map(posixpath.dirname, referenced))

        def find_unreferenced(folder: str) -> Iterator[str]:
            path = f"{self.path}/{folder}"
            version_match = _VERSION_SUFFIX_PATTERN.search(folder)
            if (
                path in referenced_parents
                or not version_match
                and folder.count("/") == 1
            ):
                for child in self.folder.names(f"{folder}/*=*"):
                    yield from find_unreferenced(f"{folder}/{child}")
            elif path not in referenced and not (
                version_match and int(version_match[1]) > current_number
            ):
                yield folder

        stale = [
            folder
            for name in self.folder.names("data/*")
            for folder in find_unreferenced(f"data/{name}")
        ]
        drafts = self.folder.names("drafts/*")
        stale += [
            f"drafts/{name}"
            for name in drafts
            if int(name.partition("-")[0]) <= current_number
        ]
        stale += [
            f"versions/{name}" for name in self.folder.names("versions/*.json")[:-1]
        ]
        return [f"{self.path}/{path}" for path in stale]


@dataclass(frozen=True)
class Version:
    """A consistent snapshot of tables, reports and notes."""

    output: Output
    number: int = 0
    stored: Mapping[str, StoredTable] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.stored

    def _entry(self, name: str) -> StoredTable:
        if name not in self.stored:
            raise LookupError(
                f"nothing named {name} is published in {self.output.path}"
            )
        return self.stored[name]

    def is_report(self, name: str) -> bool:
        """Return whether `name` is a text report rather than a table."""
        return self._entry(name).format == "text"

    def paths(self, name: str) -> list[str]:
        """Return the paths of the folders that contain a table's or report's files."""
        return _resolve_paths(self.output, self._entry(name))

    def read(self, name: str) -> DataFrame:
        """Read a table or report. The order of a report's lines is not guaranteed."""
        return _read(self.output, self._entry(name))


class Draft:
    """Staged changes for the next version. Anything unchanged is carried over from `base`."""

    def __init__(self, base: Version, resume_as: str | None = None) -> None:
        self.base = base
        self.notes = dict(base.notes)
        self._output = base.output
        self._stored = dict(base.stored)
        self._attempts = resume_as or uuid4().hex

    def __contains__(self, name: str) -> bool:
        return name in self._stored

    def write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace a table and return its rows as written."""
        self._stored[name] = self._save(name, rows, partition_by)
        return self.read(name)

    def write_once(
        self,
        name: str,
        compute: Callable[[], DataFrame],
        partition_by: str | None = None,
    ) -> DataFrame:
        """Like `write`, but reuse the table if an earlier attempt at this draft already wrote it."""
        output_folder = self._output.folder
        marker_path = self._receipt(name)
        if self.is_done(name):
            self._stored[name] = StoredTable(
                **json.loads(output_folder.read_text(marker_path))
            )
        else:
            self._stored[name] = self._save(name, compute(), partition_by)
            output_folder.create_text(
                marker_path, json.dumps(asdict(self._stored[name]))
            )
        return self.read(name)

    def do_once(self, step: str, action: Callable[[], object]) -> None:
        """Run one step of a sequence, or restore its state if an earlier attempt completed it."""
        output_folder = self._output.folder
        marker_path = self._receipt(step)
        if self.is_done(step):
            self._stored, self.notes = _parse_manifest(
                output_folder.read_text(marker_path)
            )
        else:
            action()
            output_folder.create_text(marker_path, self._content())

    def is_done(self, name: str) -> bool:
        """Return whether any attempt at this resumable draft has completed the table or step."""
        return self._output.folder.holds(self._receipt(name))

    def write_apart(
        self, rows: DataFrame, target_table: Column, tables: Mapping[str, Sequence[str]]
    ) -> None:
        """Replace several tables in a single write.

        `target_table` names each row's destination, and `tables` maps each table to its columns.
        """
        written = self._save(
            "-".join(tables), rows.withColumn("table", target_table), "table"
        ).folders
        for name, columns in tables.items():
            folders = [
                folder for folder in written if _parse_partition_value(folder) == name
            ]
            self._stored[name] = StoredTable(
                folders, rows.select(*columns).schema.jsonValue()
            )

    def write_report(self, name: str, lines: DataFrame) -> str:
        """Replace a headerless text report and return its folder.

        Sort order is preserved when the part files are read in file name order.
        """
        stored = self._stored[name] = self._save(
            name, lines.toDF("line"), file_format="text"
        )
        return f"{self._output.path}/{stored.folders[0]}"

    def take_over(
        self, name: str, source: Version | None, partition_by: str | None = None
    ) -> bool:
        """Shallow-clone a table from `source`, referencing its files instead of copying them.

        Returns whether the table could be cloned. It must have the requested partitioning and no
        upsert keys, and be under the same output root, as files elsewhere may change or be deleted.
        """
        if source is None:
            return False
        (root, job), table = posixpath.split(source.output.path), source.stored[name]
        is_compatible = table.partition_by == partition_by and not table.keys
        if not is_compatible or root != posixpath.dirname(self._output.path):
            return False
        folders = [posixpath.normpath(f"../{job}/{folder}") for folder in table.folders]
        self._stored[name] = replace(
            table, folders=folders, n_merged=max(1, table.n_merged)
        )
        return True

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return them as written. Each row is compacted at most once."""
        added = self._save(name, rows)
        table = self._stored.get(name, StoredTable([]))
        compacted = table.folders[: table.n_merged]
        uncompacted = table.folders[table.n_merged :]
        if len(uncompacted) >= MAX_FOLDERS:
            compacted = [*compacted, *self._merged(name, uncompacted)]
            uncompacted = []
        folders = [*compacted, *uncompacted, *added.folders]
        self._stored[name] = replace(added, folders=folders, n_merged=len(compacted))
        return _read(self._output, added)

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing all existing rows with the same keys."""
        added = self._save(name, rows)
        table = self._stored.get(name, StoredTable([]))
        if len(table.folders) >= MAX_FOLDERS:
            table = self._save(name, self.read(name))
        self._stored[name] = replace(
            added, folders=[*table.folders, *added.folders], keys=keys
        )

    def add_to_partitions(
        self, name: str, rows: DataFrame, partition_by: str
    ) -> DataFrame:
        """Like `append`, for a partitioned table. Partitions with no new rows are unchanged."""
        added, folders = (
            self._save(name, rows, partition_by),
            self._stored.get(name, StoredTable([])).folders,
        )
        folder_counts = Counter(map(_parse_partition_value, folders))
        to_compact = {
            value
            for value in map(_parse_partition_value, added.folders)
            if folder_counts[value] >= MAX_FOLDERS
        }
        if to_compact:
            compacted = self._merged(
                name,
                [
                    folder
                    for folder in folders
                    if _parse_partition_value(folder) in to_compact
                ],
            )
            folders = [
                *(
                    folder
                    for folder in folders
                    if _parse_partition_value(folder) not in to_compact
                ),
                *compacted,
            ]
        self._stored[name] = replace(added, folders=[*folders, *added.folders])
        return _read(self._output, added)

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_by: str, values: Iterable[object]
    ) -> None:
        """Replace the partitions listed in `values`. Every row must belong to one of them."""
        added = self._save(name, rows, partition_by)
        replaced = set(map(str, values))
        folders = self._stored.get(name, StoredTable([])).folders
        retained = [
            folder
            for folder in folders
            if _parse_partition_value(folder) not in replaced
        ]
        self._stored[name] = replace(added, folders=[*retained, *added.folders])

    def reserve(self, name: str) -> str:
        """Reserve and return a new path for an artifact with its own writer, such as a model."""
        folder = f"data/{name}-{self._unique()}"
        self._stored[name] = StoredTable([folder], format="other")
        return f"{self._output.path}/{folder}"

    def withdraw(self, *names: str) -> None:
        """Drop tables or reports from the next version."""
        for name in names:
            self._stored.pop(name, None)

    def read(self, name: str) -> DataFrame:
        """Read a full table, including the changes staged in this draft."""
        return _read(self._output, self._stored[name])

    def publish(self) -> Version:
        """Commit the draft. Raises `FileExistsError` if another run committed this version first."""
        version = Version(
            self._output, self.base.number + 1, dict(self._stored), dict(self.notes)
        )
        self._output.folder.create_text(
            f"versions/{version.number:010d}.json", self._content()
        )
        return version

    def _content(self) -> str:
        stored = {name: asdict(table) for name, table in self._stored.items()}
        return json.dumps({"stored": stored, "notes": self.notes})

    def _receipt(self, name: str) -> str:
        return f"drafts/{self.base.number + 1}-{self._attempts}/{name}.json"

    def _unique(self) -> str:
        return f"{self.base.number + 1}-{uuid4().hex}"

    def _merged(self, name: str, folders: Sequence[str]) -> Sequence[str]:
        subset = replace(self._stored[name], folders=folders)
        return self._save(
            name, _read(self._output, subset), subset.partition_by
        ).folders

    def _save(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> StoredTable:
        # Naming each write's folder like a partition lets Spark read all the writes in one scan.
        folder = f"data/{name}{'/write=' if partition_by else '-'}{self._unique()}"
        rows.write.save(
            f"{self._output.path}/{folder}", file_format, partitionBy=partition_by
        )
        folders = [folder]
        if partition_by:
            folders = [
                f"{folder}/{partition}"
                for partition in self._output.folder.names(f"{folder}/*=*")
            ]
        return StoredTable(
            folders, rows.schema.jsonValue(), file_format, partition_by=partition_by
        )


def iter_report_lines(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a report's lines in order for printing or emailing, fetching them incrementally."""
    for part_file in Folder(spark, folder).names("part-*"):
        for (line,) in spark.read.text(
            f"{folder}/{part_file}", lineSep="\n"
        ).toLocalIterator():
            yield line


def _parse_manifest(text: str) -> tuple[dict[str, StoredTable], dict[str, Any]]:
    manifest = json.loads(text)
    return {
        name: StoredTable(**entry) for name, entry in manifest["stored"].items()
    }, manifest["notes"]


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _resolve_paths(output: Output, stored: StoredTable) -> list[str]:
    root = posixpath.dirname(output.path)
    return [
        root + folder[2:] if folder.startswith("../") else f"{output.path}/{folder}"
        for folder in stored.folders
    ]


def _read(output: Output, stored: StoredTable) -> DataFrame:
    schema = StructType.fromJson(stored.schema)
    paths = _resolve_paths(output, stored)

    def load(input_paths: list[str], **options: str) -> DataFrame:
        # Restore the column order, since Spark puts partition columns last.
        return output.spark.read.load(
            input_paths, stored.format, schema, **options
        ).select(schema.names)

    if stored.keys and len(paths) > 1:
        return _merge_layers_by_key([load([path]) for path in paths], stored.keys)
    if stored.partition_by and paths:
        paths_by_base = groupby(
            sorted(paths), lambda path: path.rpartition("/write=")[0]
        )
        return reduce(
            DataFrame.union,
            (load(list(group), basePath=base) for base, group in paths_by_base),
        )
    return load(paths)


def _merge_layers_by_key(layers: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge upsert layers on read, dropping rows whose key also appears in a later layer.

    Only the later layers' keys are aggregated, so the much larger base layer is only filtered.
    """
    numbered = [
        layer.withColumn("_layer", F.lit(index)) for index, layer in enumerate(layers)
    ]
    rows = reduce(DataFrame.unionByName, numbered)
    latest_per_key = (
        reduce(DataFrame.unionByName, numbered[1:])
        .groupBy([F.col(key).alias(f"_{key}") for key in keys])
        .agg(F.max("_layer").alias("_newest"))
    )
    key_conditions = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    join_conditions = [*key_conditions, F.col("_layer") < F.col("_newest")]
    return rows.join(latest_per_key, join_conditions, "left_anti").drop("_layer")
