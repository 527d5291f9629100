"""Tests that publishing is atomic and preserves the data it does not overwrite."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from scanroom.sinks import output as output_module
from scanroom.sinks.output import Output
from scanroom.sinks.scratch import scratch_tables, get_scratch_dir
from tests.support.rows import collect_sorted


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "job"))


@pytest.fixture
def pairs(spark):
    return lambda values: spark.sql(f"VALUES {values} AS pair (key, value)")


def test_draft_is_invisible_to_readers_until_published(output, pairs):
    first_draft = output.draft()
    first_draft.write("a", pairs("(1, 'old')"))
    first_draft.write("b", pairs("(2, 'kept')"))
    first_version = first_draft.publish()

    second_draft = output.draft()
    second_draft.write("a", pairs("(1, 'new')"))
    assert collect_sorted(output.current().read("a")) == [(1, "old")]
    assert output.superseded() == []

    second_draft.publish()
    assert collect_sorted(output.current().read("a")) == [(1, "new")]
    assert collect_sorted(output.current().read("b")) == [(2, "kept")]
    assert collect_sorted(first_version.read("a")) == [(1, "old")]
    assert output.superseded() == [
        *first_version.paths("a"),
        f"{output.path}/versions/0000000001.json",
    ]


def test_only_first_concurrent_publish_succeeds(output, pairs):
    first_draft = output.draft()
    second_draft = output.draft()
    first_draft.write("a", pairs("(1, 'quick')"))
    second_draft.write("a", pairs("(1, 'slow')"))
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert collect_sorted(output.current().read("a")) == [(1, "quick")]


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(
    output, pairs, monkeypatch
):
    monkeypatch.setattr(output_module, "MAX_FOLDERS", 2)
    initial_values = "(1, 'a'), (1, 'b'), (2, 'c'), (NULL, 'd')"
    for values in [initial_values, "(1, 'e')", "(3, 'f'), (NULL, 'g')"]:
        draft = output.draft()
        draft.upsert("table", pairs(values), ["key"])
        version = draft.publish()
    assert collect_sorted(version.read("table")) == [
        (None, "g"),
        (1, "e"),
        (2, "c"),
        (3, "f"),
    ]
    assert len(version.paths("table")) == 2


def test_appended_folders_are_compacted_only_once(output, pairs, monkeypatch):
    monkeypatch.setattr(output_module, "MAX_FOLDERS", 2)
    versions = []
    for number in range(5):
        draft = output.draft()
        draft.append("table", pairs(f"({number}, 'a')"))
        versions.append(draft.publish())
    assert collect_sorted(versions[-1].read("table"), "key") == [0, 1, 2, 3, 4]
    assert [len(version.paths("table")) for version in versions] == [1, 2, 2, 3, 3]
    assert versions[2].paths("table")[0] == versions[4].paths("table")[0]


def test_reading_unpublished_table_raises(output):
    with pytest.raises(LookupError, match="nothing named rows"):
        output.current().read("rows")


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with scratch_tables(spark) as materialize:
        [file] = materialize(spark.range(3, numPartitions=1)).inputFiles()
        path = Path(file.removeprefix("file:")).resolve()
        assert path.is_file()
    assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not path.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_abandoned_drafts_are_superseded_once_they_cannot_be_published(output, pairs):
    abandoned_draft = output.draft("monday")
    [file] = abandoned_draft.write_once(
        "a", lambda: pairs("(1, 'copy')").coalesce(1)
    ).inputFiles()
    assert output.superseded() == []
    output.draft().publish()
    folder = str(Path(file.removeprefix("file:")).resolve().parent)
    assert output.superseded() == [folder, f"{output.path}/drafts/1-monday"]


def test_partitions_referenced_by_another_job_are_not_superseded(
    spark, output, pairs, tmp_path
):
    def publish(values):
        draft = output.draft()
        draft.write("table", pairs(values), "value")
        return draft.publish()

    first_version = publish("(1, 'a/b'), (2, 'kept')")
    sibling_draft = Output(spark, str(tmp_path / "taker")).draft()
    other_root_output = Output(spark, str(tmp_path / "far" / "off"))
    assert not other_root_output.draft().take_over("table", first_version, "value")
    assert sibling_draft.take_over("table", first_version, "value")
    sibling_draft.replace_partitions("table", pairs("(3, 'a/b')"), "value", ["a/b"])
    assert collect_sorted(sibling_draft.publish().read("table")) == [
        (2, "kept"),
        (3, "a/b"),
    ]

    publish("(4, 'new')")
    replaced_path, _ = first_version.paths("table")
    assert output.superseded() == [
        replaced_path,
        f"{output.path}/versions/0000000001.json",
    ]


def test_compacts_only_partitions_with_too_many_folders(output, pairs, monkeypatch):
    monkeypatch.setattr(output_module, "MAX_FOLDERS", 2)
    draft = output.draft()
    for values in ["(1, 'busy'), (2, 'quiet')", "(3, 'busy')", "(4, 'busy')"]:
        draft.add_to_partitions("table", pairs(values), "value")
    version = draft.publish()
    assert collect_sorted(version.read("table"), "key") == [1, 2, 3, 4]
    assert [path.rpartition("=")[2] for path in version.paths("table")] == [
        "quiet",
        "busy",
        "busy",
    ]
