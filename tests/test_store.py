"""Tests for the table store, input validation and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit
from demandlab.session import get_shared_dir
from demandlab.sources import files
from demandlab.sources.store import Store
from demandlab.sources.tables import read_table
from tests.support import assert_same_rows


def test_failed_transaction_preserves_committed_tables(spark, tmp_path):
    with Store(spark, str(tmp_path)).transaction() as txn:
        txn.replace("a", spark.range(2))
    with pytest.raises(PySparkException), Store(
        spark, str(tmp_path)
    ).transaction() as txn:
        txn.replace("a", spark.range(5))
        txn.replace("b", spark.range(5).where(assert_true(col("id") < 3).isNull()))
    store = Store(spark, str(tmp_path))
    assert store.tables == ["a"]
    assert_same_rows(store.read("a"), [(0,), (1,)])


def test_replace_does_not_delete_existing_files(spark, tmp_path):
    store_dir = tmp_path / "with space"
    store = Store(spark, str(store_dir))
    with store.transaction() as txn:
        previous_df = txn.replace("a", spark.range(2))
    (store_dir / "notes.txt").write_text("kept")
    with store.transaction() as txn:
        txn.replace("a", spark.range(7, 8).toDF("other"))
    assert store.read("a").collect()[0].asDict() == {"other": 7}
    assert previous_df.count() == 2 and (store_dir / "notes.txt").exists()


def test_repeated_appends_are_compacted(spark, monkeypatch):
    monkeypatch.setattr("demandlab.sources.store.FOLDERS_PER_TIER", 2)
    store = Store(spark)
    for i in range(5):
        with store.transaction() as txn:
            inserted_df = txn.append_new("a", spark.range(i + 1), ["id"], lit("only"))
        assert_same_rows(inserted_df, [(i,)])
    assert_same_rows(store.read("a"), spark.range(5))
    assert len({Path(file).parent for file in store.read("a").inputFiles()}) == 2


def test_concurrent_write_raises_conflict(spark):
    store = Store(spark)
    with pytest.raises(
        RuntimeError, match="Another job"
    ), store.transaction() as stale_txn:
        stale_txn.replace("a", spark.range(1))
        with store.transaction() as concurrent_txn:
            concurrent_txn.replace("a", spark.range(2))
    assert store.read("a").count() == 2


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Return a stub SparkSession with no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_checkpoint_dir_is_required_outside_local_mode():
    assert (
        get_shared_dir(make_stub_session("yarn", {"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    assert Path(get_shared_dir(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", {}))


def test_unqualified_local_path_is_rejected_on_cluster(monkeypatch):
    monkeypatch.setattr(files, "_default_filesystem", lambda _: "file:///")
    assert (
        files.qualify_path(make_stub_session("yarn", {}), "file:/mount")
        == "file:/mount"
    )
    with pytest.raises(ValueError, match="Name the storage"):
        files.qualify_path(make_stub_session("yarn", {}), "/mount")


def test_plain_table_is_read_without_direct_filesystem_access(
    spark, small_dir, monkeypatch
):
    monkeypatch.delattr(files, "locate")
    assert read_table(spark, small_dir, "experiments").count() > 0
