from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from blotter.session import run_concurrently
from blotter.storage.files import Journal
from blotter.storage.incremental import IncrementalTables
from blotter.storage.scratch import new_folder, stage, stage_result, staging_scope
from blotter.storage.tables import TableFolder
from tests.support import tuples


def numbers(spark, start, stop):
    return spark.range(start, stop).selectExpr("id", "id % 3 AS part")


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_staged_tables_stay_in_checkpoint_dir_until_scope_exits(spark):
    outer_df = stage(spark.range(3))
    with staging_scope():
        [scoped_files] = run_concurrently(
            spark, lambda: get_input_files(stage(spark.range(3)))
        )
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
        assert all(
            file.exists() and file.is_relative_to(checkpoint_dir)
            for file in scoped_files
        )
    assert scoped_files and not any(file.exists() for file in scoped_files)
    assert outer_df.count() == 3


def test_stage_result_keeps_result_and_deletes_intermediate_tables(spark):
    intermediate_files = []

    def compute():
        intermediate_df = stage(spark.range(3))
        intermediate_files.extend(get_input_files(intermediate_df))
        return intermediate_df

    assert stage_result(compute).count() == 3
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_cluster_session_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(SimpleNamespace(sparkContext=context, conf={}), "anything")


def test_local_session_without_checkpoint_dir_uses_fallback_dir(
    spark, tmp_path, monkeypatch
):
    context = SimpleNamespace(
        master="local", getCheckpointDir=lambda: None, applicationId="app"
    )
    conf = {"spark.sql.warehouse.dir": str(tmp_path / "catalog")}
    session = SimpleNamespace(
        sparkContext=context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
    )
    monkeypatch.delenv("BLOTTER_LOCAL_DIR", raising=False)
    assert Path(new_folder(session, "anything")).is_relative_to(tmp_path / "catalog")
    monkeypatch.setenv("BLOTTER_LOCAL_DIR", str(tmp_path / "own"))
    assert Path(new_folder(session, "anything")).is_relative_to(tmp_path / "own")


def test_overwrite_removes_stale_partitions(spark, tmp_path, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    folder = TableFolder(spark, str(tmp_path))
    folder.overwrite("numbers", numbers(spark, 0, 6), "part")
    assert tuples(folder.overwrite("numbers", numbers(spark, 7, 8), "part")) == [(7, 1)]


def test_journal_rejects_conflicting_write(spark, tmp_path):
    first = Journal(spark, str(tmp_path))
    second = Journal(spark, str(tmp_path))
    first.record(winner="first")
    with pytest.raises(FileExistsError):
        second.record(winner="second")
    assert Journal(spark, str(tmp_path)).latest["winner"] == "first"


def test_update_is_atomic(spark, tmp_path):
    store = IncrementalTables(spark, str(tmp_path))
    with store.update(step=1) as update:
        update.replace("a", spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.update(step=2) as update:
        update.append("a", spark.range(1, 5))
        update.replace("b", spark.range(1))
        raise KeyboardInterrupt

    reopened = IncrementalTables(spark, str(tmp_path))
    assert tuples(reopened.read("a")) == [(0,)]
    assert "b" not in reopened and reopened.notes == {"step": 1}
    with reopened.update() as update:
        update.append("a", spark.range(9, 10))
    assert tuples(reopened.read("a")) == [(0,), (9,)]


def test_replace_partitions_clears_listed_partitions_without_new_rows(spark, tmp_path):
    store = IncrementalTables(spark, str(tmp_path))
    with store.update() as update:
        update.replace("numbers", numbers(spark, 0, 3), "part")
    with store.update() as update:
        update.replace_partitions("numbers", numbers(spark, 4, 5), "part", [1, 2])
    assert tuples(store.read("numbers")) == [(0, 0), (4, 1)]
    assert tuples(store.read("numbers", [2])) == []
    [first_update_dir] = tmp_path.glob("numbers/update=0000000001-*")
    assert store.superseded_folders("numbers") == [
        f"{first_update_dir}/part={part}" for part in (1, 2)
    ]


def test_stale_writer_fails_without_corrupting_table(spark, tmp_path):
    current_store, stale_store = (
        IncrementalTables(spark, str(tmp_path)) for _ in range(2)
    )
    with current_store.update() as update:
        update.replace("a", spark.range(1))
    with pytest.raises(FileExistsError), stale_store.update() as update:
        update.replace("a", spark.range(5))
    assert tuples(IncrementalTables(spark, str(tmp_path)).read("a")) == [(0,)]


def test_compaction_preserves_rows_and_metadata(spark, tmp_path):
    store = IncrementalTables(spark, str(tmp_path))
    for batch in range(2):
        with store.update(batch=batch) as update:
            update.append("a", spark.range(batch, batch + 1))
    store.compact("a")
    assert len(store.folders("a").names) == 1
    assert (tuples(store.read("a")), store.notes) == ([(0,), (1,)], {"batch": 1})


def test_appends_trigger_auto_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("blotter.storage.incremental.FOLD_EVERY", 3)
    store = IncrementalTables(spark, str(tmp_path))
    folder_counts = []
    for batch in range(10):
        with store.update() as update:
            update.append("numbers", numbers(spark, 3 * batch, 3 * batch + 3), "part")
        folder_counts.append(len(store.folders("numbers").only([0]).names))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert tuples(store.read("numbers")) == tuples(numbers(spark, 0, 30))
