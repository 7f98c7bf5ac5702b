"""Test that table commits are atomic and that a run removes only its own scratch files."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from tallyhouse.cli import main
from tallyhouse.storage.files import Location
from tallyhouse.storage.scratch import materialize, new_scratch_path, scratch_scope
from tallyhouse.storage.store import Append, Replace, Store, Table
from tests.support import assert_same_rows

COUNTS = Table(
    "counts", "word string, n bigint, part int", keys=("word",), partition="part"
)
NOTES = Table("notes", "note string")


@pytest.fixture
def store(spark, table, tmp_path) -> Store:
    store = Store(spark, f"{tmp_path}/a [store]")
    store.commit(
        Append(COUNTS, table([("a", 1, 1), ("b", 1, 2), ("c", 1, None)], COUNTS.schema))
    )
    return store


def test_unused_folders_excludes_folders_from_later_commits(
    spark, store, table, capsys
):
    Store(spark, str(store.root)).commit(
        Replace(COUNTS, table([("z", 1, 1)], COUNTS.schema))
    )
    assert store.unused_folders() == []
    assert main(["unused-folders", str(store.root)]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 3


def test_replace_with_no_rows_clears_partitions(store, table):
    store.commit(Replace(COUNTS, table([], COUNTS.schema), partitions=[1, None]))
    assert_same_rows(store.read(COUNTS), [("b", 1, 2)])


def test_compaction_preserves_rows_and_last_batch_id(store, table):
    store.commit(Append(COUNTS, table([("z", 1, 1)], COUNTS.schema)), batch=4)
    store.compact(COUNTS)
    assert_same_rows(store.read(COUNTS, [1]), [("a", 1, 1), ("z", 1, 1)])
    assert len(store.read(COUNTS, [1]).inputFiles()) == 1 and store.last_batch == 4


def test_failed_commit_leaves_all_tables_unchanged(spark, store, table):
    failing_df = spark.range(1).select(
        raise_error(lit("disk full")).cast("string").alias("note")
    )
    with pytest.raises(Exception, match="disk full"):
        store.commit(
            Replace(COUNTS, table([("z", 1, 1)], COUNTS.schema)),
            Append(NOTES, failing_df),
        )

    reopened_store = Store(spark, str(store.root))
    assert sorted(row.word for row in reopened_store.read(COUNTS).collect()) == [
        "a",
        "b",
        "c",
    ]
    assert not reopened_store.holds(NOTES)


def test_concurrent_writer_is_rejected(spark, store, table):
    concurrent_store = Store(spark, str(store.root))
    store.commit(Append(NOTES, table([("first",)], NOTES.schema)))
    with pytest.raises(FileExistsError):
        concurrent_store.commit(Append(NOTES, table([("second",)], NOTES.schema)))


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_file = materialize(spark.range(1)).inputFiles()[0]
        assert Location(spark, scoped_file).exists()
    assert not Location(spark, scoped_file).exists()
    assert unscoped_df.count() == 1


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=fake_context, conf={}), "table")


def test_failed_atomic_write_leaves_no_files(spark, tmp_path: Path):
    output = Location(spark, f"{tmp_path}/out")
    with pytest.raises(RuntimeError), output.created_atomically() as staging:
        staging.write_text("half")
        raise RuntimeError
    assert not list(tmp_path.iterdir())
