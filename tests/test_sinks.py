"""Tests for atomic overwrites, idempotent batch writes and crash recovery."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hangarcast.literals import create_literal_df
from hangarcast.sinks import obsolete_folders, read_published, stored_table
from hangarcast.sinks.outputs import Snapshot
from hangarcast.sinks.scratch import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    temporary_folder,
)
from hangarcast.sinks.stored_table import Batch, StoredTable
from hangarcast.sinks.versions import MergeSpec, VersionLog
from tests.support import (
    assert_same_rows,
    read_folder_contents,
    stopping_at_commit,
    write_files,
)

SCHEMA = "key int, amount bigint"
SUM_MERGE = MergeSpec(["key"], {"amount": "sum(amount)"})


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, pairs, SCHEMA)


class TestSnapshot:
    @pytest.fixture
    def snapshot(self, spark, tmp_path):
        return Snapshot(spark, str(tmp_path))

    def test_rerun_replaces_table_without_affecting_readers(self, snapshot, rows):
        previous_df = snapshot.replace(rows((1, 1), (2, 2)), partition_by="key")
        snapshot.replace(rows((1, 5)), partition_by="key")
        assert_same_rows(snapshot.read(), [(1, 5)])
        assert_same_rows(previous_df, [(1, 1), (2, 2)])

    def test_failed_commit_keeps_previous_version(self, spark, snapshot, rows):
        snapshot.replace(rows((1, 1)))
        with stopping_at_commit(1):
            snapshot.replace(rows((1, 5)))
        assert_same_rows(read_published(spark, snapshot.path), [(1, 1)])

    def test_uncommitted_first_write_is_not_visible(self, snapshot, rows):
        with stopping_at_commit(1):
            snapshot.replace(rows((1, 1)))
        assert snapshot.folder() is None
        with pytest.raises(FileNotFoundError, match="no table"):
            snapshot.read()

    def test_empty_table_preserves_schema(self, snapshot, rows):
        stored_df = snapshot.replace(rows(), partition_by="key")
        assert (stored_df.dtypes, stored_df.count()) == (rows().dtypes, 0)

    def test_preserves_preexisting_files(self, snapshot, rows, tmp_path):
        write_files(tmp_path, {"notes.txt": "keep"})
        snapshot.replace(rows((1, 1)))
        assert (tmp_path / "notes.txt").read_text() == "keep"

    def test_all_but_last_two_versions_are_obsolete(self, spark, snapshot, rows):
        folders = [snapshot.publish(rows((1, n)).write.parquet) for n in range(4)]
        assert obsolete_folders(spark, snapshot.path) == folders[:2]


class TestStoredTable:
    @pytest.fixture
    def open_table(self, spark, tmp_path):
        return lambda: StoredTable(
            spark, str(tmp_path), SCHEMA, F.col("key") % 2, SUM_MERGE
        )

    def test_upsert_writes_only_incoming_rows(self, open_table, rows):
        table = open_table()
        table.append(Batch("feed", 0), rows((1, 1), (2, 2)))
        even_files = table.read(["0"]).inputFiles()
        table.append(Batch("feed", 1), rows((1, 10), (3, 3)))
        assert_same_rows(table.read(), [(1, 11), (2, 2), (3, 3)])
        assert table.read(["0"]).inputFiles() == even_files
        assert_same_rows(table.parts(), [(1, 1), (2, 2), (1, 10), (3, 3)])
        assert_same_rows(table.read(version=1), [(1, 1), (2, 2)])

    def test_batch_replay_is_idempotent(self, open_table, rows, tmp_path):
        for batch_id in (0, 1):
            open_table().append(Batch("feed", batch_id), rows((1, 1)))
        contents_before = read_folder_contents(tmp_path)
        open_table().append(Batch("feed", 1), rows((1, 1)))
        open_table().append(Batch("feed", 0), rows((1, 1)))
        assert read_folder_contents(tmp_path) == contents_before
        assert open_table().applied_batches() == [Batch("feed", 1)]

    def test_failed_batch_is_applied_exactly_once_on_retry(self, open_table, rows):
        open_table().append(Batch("feed", 0), rows((1, 1)))
        with stopping_at_commit(1):
            open_table().append(Batch("feed", 1), rows((1, 10)))
        assert_same_rows(open_table().read(), [(1, 1)])
        open_table().append(Batch("feed", 1), rows((1, 10)))
        assert_same_rows(open_table().read(), [(1, 11)])

    def test_concurrent_write_conflict_fails_without_data_loss(
        self, open_table, rows, monkeypatch
    ):
        def commit_after_concurrent_write(log, version):
            monkeypatch.undo()
            open_table().append(Batch("other"), rows((1, 100)))
            log.commit(version)

        monkeypatch.setattr(VersionLog, "commit", commit_after_concurrent_write)
        with pytest.raises(FileExistsError):
            open_table().append(Batch("feed"), rows((1, 1)))
        assert_same_rows(open_table().read(), [(1, 100)])

    def test_long_running_writer_deletes_only_its_own_obsolete_files(
        self, open_table, rows, tmp_path
    ):
        open_table().append(Batch("earlier run"), rows((1, 1)))
        existing_files = set(read_folder_contents(tmp_path))
        table = open_table()
        for batch_id in range(20):
            table.append(
                Batch("feed", batch_id), rows((1, 1), (2 if batch_id == 0 else 1, 1))
            )
        assert_same_rows(table.read(), [(1, 40), (2, 1)])
        assert len(list(tmp_path.glob("data-*/part=*"))) == 7
        assert existing_files < set(read_folder_contents(tmp_path))

    def test_compacts_files_after_max_appends(self, open_table, rows, monkeypatch):
        monkeypatch.setattr(stored_table, "MAX_APPENDS", 2)
        table = open_table()
        for batch_id in range(5):
            table.append(Batch("feed", batch_id), rows((1, batch_id)))
        assert_same_rows(table.read(), [(1, 10)])
        assert_same_rows(table.parts(), [(1, 6), (1, 4)])
        assert all("data-00000005" in path for path in table.read().inputFiles())

    def test_retains_folder_containing_live_partition(
        self, spark, open_table, rows, tmp_path
    ):
        table = open_table()
        table.append(Batch("start"), rows((1, 1), (2, 2)))
        for batch_id in range(3):
            table.append(
                Batch("feed", batch_id), rows((1, batch_id + 2)), replacing=["1"]
            )
        (obsolete,) = obsolete_folders(spark, str(tmp_path))
        assert "data-00000002" in obsolete
        assert_same_rows(read_published(spark, str(tmp_path)), [(1, 4), (2, 2)])


class TestScratchSpace:
    def test_is_created_in_checkpoint_dir_and_deleted_on_exit(self, spark, rows):
        with temporary_folder(spark, "test") as folder:
            rows((1, 1)).write.parquet(f"{folder}/rows")
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert str(folder).startswith(checkpoint_dir)
        assert not folder.exists()

    def test_cluster_requires_checkpoint_dir(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
            create_scratch_folder(
                SimpleNamespace(conf={}, sparkContext=context), "test"
            )
