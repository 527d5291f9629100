"""Tests for reading extracts, text exports, review feed files and live directory trees."""

import csv
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from scanroom.errors import SchemaError
from scanroom.sources.exports import read_export, read_feed_files
from scanroom.sources.schemas import SCHEMAS, conform_to_schema
from scanroom.sources.trees import list_trees
from tests.support.rows import NOW, TICK, form, collect_sorted

FORM_COLUMNS = SCHEMAS["form"].names


def write_csv(path, header, *rows, **dialect):
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, **dialect).writerows([header, *rows])
    return str(path)


def test_conform_to_schema_casts_types_and_requires_declared_columns(spark):
    raw_df = spark.sql(
        "SELECT 'x' AS extra, 1 AS envelope_id, 2.0 AS envelope_batch_id"
    )
    dtypes = [dtype for _, dtype in conform_to_schema("envelope", raw_df).dtypes]
    assert dtypes == ["string", "bigint", "bigint"]
    with pytest.raises(SchemaError, match="envelope_batch_id"):
        conform_to_schema("envelope", raw_df.drop("envelope_batch_id"))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_edge_case_values_round_trip_through_csv_export(spark, tmp_path, line_end):
    texts = [
        " 007 ",
        " ",
        'a,"b"',
        '"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        '\\"',
        "é–",
        "#",
        "NULL",
    ]
    forms = [
        (n, -n, None, 2**62, text, NOW + TICK, text) for n, text in enumerate(texts)
    ]
    dialect = {"lineterminator": line_end, "quoting": csv.QUOTE_NONNUMERIC}
    path = write_csv(tmp_path / "form.csv", FORM_COLUMNS, *forms, **dialect)
    assert collect_sorted(read_export(spark, path, "form")) == [
        (*row, None, None) for row in forms
    ]


def test_read_export_rejects_mismatched_headers(spark, tmp_path):
    write_csv(tmp_path / "export" / "a.csv", FORM_COLUMNS, form(1))
    write_csv(tmp_path / "export" / "b.csv", FORM_COLUMNS[::-1], form(2)[::-1])
    with pytest.raises((PySparkException, Py4JJavaError), match="header"):
        read_export(spark, str(tmp_path / "export"), "form").collect()


def test_feed_line_order_is_preserved_across_files_and_splits(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "64"})
    first_file_lines = [""] * 100 + [f"B F{number} 01 AB \r" for number in range(40)]
    (tmp_path / "list 10%.txt").write_bytes(b"last\nwithout an end")
    (tmp_path / "list 09%.txt").write_bytes(
        "".join(f"{line}\n" for line in first_file_lines).encode()
    )
    lines = collect_sorted(read_feed_files(spark, str(tmp_path)))
    assert [text for _, text in lines] == [*first_file_lines, "last", "without an end"]
    assert len(dict(lines)) == len(lines)


def test_same_named_feed_files_in_different_folders_are_not_interleaved(
    spark, tmp_path
):
    for folder in ("day 2", "day 1"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "list.txt").write_text(f"{folder} a\n{folder} b\n")
    lines = collect_sorted(read_feed_files(spark, f"{tmp_path}/*"))
    assert [text for _, text in lines] == ["day 1 a", "day 1 b", "day 2 a", "day 2 b"]


@pytest.fixture
def tree(tmp_path):
    root = tmp_path / "tree"
    for folder in ("ENW_1/1_FORM/deep", "empty", ".hidden", "_under"):
        (root / folder).mkdir(parents=True)
    (root / "ENW_1" / "batch.scanned").touch()
    (root / "ENW_1" / "docinfo.txt").write_bytes(b"1_FORM 2\r\n")
    (root / "ENW_1" / "1_FORM" / "deep" / "é [x]*.tif").write_bytes(b"12345")
    (root / "_under" / "loop").symlink_to(root)
    return root


@pytest.mark.parametrize("entries_per_task", [0, 2, 1000])
def test_tree_listing_matches_os_walk(spark, tree, entries_per_task):
    expected_paths = [
        f"{parent}/{name}"
        for parent, folders, files in os.walk(tree)
        for name in folders + files
    ]
    listing = list_trees(
        spark, {"A": str(tree), "B": str(tree / "empty")}, entries_per_task
    )
    assert collect_sorted(listing, "rel_path") == sorted(
        os.path.relpath(path, tree) for path in expected_paths
    )


def test_list_trees_rejects_non_directory_root(spark, tree):
    with pytest.raises(NotADirectoryError):
        list_trees(spark, {"A": str(tree / "ENW_1" / "docinfo.txt")})
