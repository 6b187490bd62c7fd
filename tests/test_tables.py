"""Tests for the data visible to readers before, during and after each type of stored table write."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from farelane.plans.loads.upkeep import compact, find_unused_folders
from farelane.sources.basis import SourceLineage
from farelane.sources.batches import MergeOnReadTable
from farelane.sources.tables import StoredTable, TableSpec
from tests.helpers import inject_concurrent_job, create_df, rows_of

COLUMNS = "id int, value string, day int"


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(spark, COLUMNS, list(records))


@pytest.fixture
def table(spark, tmp_path, rows) -> StoredTable:
    stored_table = StoredTable(
        spark, str(tmp_path), TableSpec("things", COLUMNS, ("id",), partition_by="day")
    )
    stored_table.replace(rows((1, "a", 1), (2, "b", 2), (3, "c", 3)))
    return stored_table


def test_missing_table_reads_as_empty_and_corrupt_table_raises(spark, tmp_path, table):
    missing_table = StoredTable(spark, str(tmp_path / "elsewhere"), table.spec)
    assert not missing_table.exists() and missing_table.read().isEmpty()
    assert missing_table.read().dtypes == table.read().dtypes

    (tmp_path / "things" / "_current").write_text("rows=lost/day=1")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        table.read()


def test_failed_or_uncommitted_write_leaves_table_unchanged(table, rows):
    rows_before = rows_of(table.read())
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            table.read().withColumn(
                "value", when(col("id") > 1, raise_error("halfway"))
            )
        )
    draft = table.draft(rows((9, "z", 9)))
    assert rows_of(table.read()) == rows_before
    assert draft.location.uri in find_unused_folders(table)


def test_read_snapshot_is_isolated_and_can_overwrite_its_source_table(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 1"))
    assert (snapshot_df.count(), table.read().count()) == (3, 1)


def test_null_partition_rows_are_split_out_by_draft_and_rejected_by_replace(
    table, rows
):
    input_df = rows((1, "kept", 1), (2, "aside", None))
    with pytest.raises(ValueError, match="lack their day"):
        table.replace(input_df)
    draft = table.draft(input_df)
    draft.replace()
    assert (rows_of(table.read()), rows_of(draft.set_aside)) == (
        [(1, "kept", 1)],
        [(2, "aside", None)],
    )


def test_partition_overwrite_leaves_other_partitions_unchanged(table, rows):
    table.replace(rows((7, "new", 1)), partitions=[1, 2])
    assert rows_of(table.read()) == [(3, "c", 3), (7, "new", 1)]
    with pytest.raises(ValueError, match="outside"):
        table.replace(rows((8, "stray", 3)), partitions=[1])


@pytest.mark.parametrize("streamed", [False, True])
def test_upserts_insert_update_move_and_delete(spark, table, rows, streamed):
    first_writer, second_writer = (
        MergeOnReadTable(table, batch_id) if streamed else table
        for batch_id in range(2)
    )
    unaffected_folders = table.folders([3])
    first_writer.merge(
        rows((1, "moved", 4), (5, "new", 2)), outdated=rows((1, "a", 1), (2, "b", 2))
    )
    second_writer.merge(
        rows((5, None, 2), (2, "back", 2)), outdated=rows((5, "new", 2))
    )
    expected = [(1, "moved", 4), (2, "back", 2), (3, "c", 3), (5, None, 2)]
    assert rows_of(second_writer.read()) == expected
    assert rows_of(second_writer.read([1, 4])) == expected[:1]

    MergeOnReadTable(table).fold()
    assert (
        rows_of(table.read()) == expected and table.folders([3]) == unaffected_folders
    )
    assert MergeOnReadTable(table).updates.unfolded() == []
    parquet_df = spark.read.parquet(
        *((table.root / folder).uri for folder in table.folders())
    )
    assert rows_of(parquet_df, "id", "value") == [row[:2] for row in expected]


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_empty_write_leaves_no_new_files(spark, tmp_path, rows, partition_by):
    table = StoredTable(
        spark, str(tmp_path), TableSpec("quiet", COLUMNS, ("id",), partition_by)
    )
    table.append(rows((1, "a", 1)))
    files_before = set(tmp_path.rglob("*"))
    for write in (table.append, table.merge):
        write(rows())
    assert set(tmp_path.rglob("*")) == files_before


def test_replayed_batch_is_skipped_and_lost_checkpoint_raises(table, rows):
    for batch_id, row in (
        (0, (4, "once", 1)),
        (0, (4, "twice", 1)),
        (1, (5, "next", 1)),
    ):
        MergeOnReadTable(table, batch_id).merge(rows(row))
    assert rows_of(MergeOnReadTable(table).read([1]), "value") == [
        ("a",),
        ("next",),
        ("once",),
    ]
    with pytest.raises(ValueError, match="ahead of"):
        MergeOnReadTable(table, 0).merge(rows((6, "from a new checkpoint", 1)))


def test_compaction_merges_small_writes_without_deleting_committed_files(table, rows):
    table.append(rows((4, "second", 1)))
    table.append(rows((5, "third", 1)))
    compact(table)
    assert len(table.folders()) == 3
    assert rows_of(table.read([1]), "id") == [(1,), (4,), (5,)]
    assert [Path(folder).is_dir() for folder in find_unused_folders(table)] == [
        True,
        True,
    ]


def test_lineage_tracks_changed_partitions_until_another_job_writes_target(
    spark, tmp_path, table, rows
):
    derived_table = StoredTable(spark, str(tmp_path / "derived"), table.spec)
    SourceLineage(derived_table, table).note()
    assert not SourceLineage(derived_table, table).has_changed
    table.replace(rows((7, "new", 1)), partitions=[1, 2])
    assert SourceLineage(derived_table, table).changed_partitions() == {"1", "2"}
    derived_table.replace(rows((1, "theirs", 1)))
    assert SourceLineage(derived_table, table).changed_partitions() is None


def test_compaction_preserves_concurrent_appends(spark, tmp_path, table, rows):
    table.append(rows((4, "d", 1)))
    concurrent_writer = StoredTable(spark, str(tmp_path), table.spec)
    inject_concurrent_job(
        table, lambda: concurrent_writer.append(rows((5, "theirs", 1)))
    )
    compact(table)
    assert rows_of(table.read([1]), "value") == [("a",), ("d",), ("theirs",)]
