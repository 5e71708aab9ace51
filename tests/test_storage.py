"""Verify that table writes are atomic and temporary data uses the shared scratch directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, raise_error, when

from doorstep import session
from doorstep.operators.frames import create_dataframe
from doorstep.sources import buckets, tables
from doorstep.sources.tables import StoredTable
from tests.support import NO_BROADCAST_CONF, assert_same_rows, settings

SCHEMA = "key string, value int"
ROWS = [("a", 1), ("b", 2), (None, 3)]


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "a table"), SCHEMA, ["key"])
    stored_table.replace(create_dataframe(spark, ROWS, SCHEMA))
    return stored_table


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.merge])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    value_col = when(col("id") < 90, col("id")).otherwise(raise_error("disk full"))
    failing_df = spark.range(0, 100, 1, 4).select(
        expr("string(id) AS key"), value_col.alias("value")
    )
    with pytest.raises(Exception, match="disk full"):
        write(table, failing_df)
    assert_same_rows(table.read(), ROWS)
    write(table, create_dataframe(spark, [("a", 9)], SCHEMA))
    assert ("a", 9) in table.read().collect()


def test_failed_audit_aborts_write(table):
    def fail_audit(staged_df):
        raise ValueError(f"only {staged_df.count()} row")

    with pytest.raises(ValueError, match="only 1 row"):
        table.replace(table.read().filter("value = 1"), audit=fail_audit)
    assert_same_rows(table.read(), ROWS)


def test_merge_supports_upserts_deletes_and_null_keys(spark, table):
    original_df = table.read()
    for changes in (
        [("a", None), ("b", None), (None, 30)],
        [("a", 10), ("c", 4)],
        [("c", 4)],
    ):
        table.merge(
            create_dataframe(spark, changes, SCHEMA), delete_when="value IS NULL"
        )
    expected = [("a", 10), ("c", 4), (None, 30)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(StoredTable(spark, table.folder.path).read(), expected)
    assert_same_rows(spark.read.parquet(table.compact()), expected)
    assert_same_rows(original_df, ROWS)


def test_merges_are_compacted_into_snapshot_at_threshold(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    table.merge(create_dataframe(spark, [("a", 5)], SCHEMA))
    assert table.superseded() == []
    table.merge(create_dataframe(spark, [("a", 6)], SCHEMA))
    assert len(table.superseded()) == 3
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert_same_rows(table.read(), [("a", 6), *ROWS[1:]])


def test_truncate_and_drop_do_not_delete_files(spark, table, tmp_path):
    original_files = set(tmp_path.rglob("*"))
    table.truncate()
    reopened = StoredTable(spark, table.folder.path)
    assert (reopened.count(), reopened.read().dtypes) == (
        0,
        [("key", "string"), ("value", "int")],
    )
    table.drop()
    table.drop()
    assert (table.exists(), table.count()) == (False, 0)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert original_files <= set(tmp_path.rglob("*"))


def test_repeated_merges_keep_version_history_bounded(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 3)
    with settings(spark, {tables.RETENTION_SETTING: "0"}):
        for value in range(10):
            table.merge(create_dataframe(spark, [("a", value)], SCHEMA))
            assert len(list((tmp_path / "a table").iterdir())) <= 3
    assert_same_rows(table.read(), [("a", 9), *ROWS[1:]])


def test_versions_from_another_run_are_listed_but_never_removed(spark, table, tmp_path):
    copied_path = shutil.copytree(tmp_path / "a table", tmp_path / "older")
    copied_table = StoredTable(spark, str(copied_path), SCHEMA)
    with settings(spark, {tables.RETENTION_SETTING: "0"}):
        copied_table.truncate()
        copied_table.truncate()
    assert [Path(path).name for path in copied_table.superseded()] == [
        "00000001-snapshot"
    ]


def test_key_lookup_prunes_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 50)
    table = buckets.BucketedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(
        spark.range(1_000).selectExpr(
            "string(nullif(id, 0)) AS key", "int(id) AS value"
        )
    )
    table.merge(create_dataframe(spark, [("7", -7), ("8", -8)], SCHEMA))
    assert table.count() == 1_000
    keys_df = create_dataframe(spark, [("7",), ("500",), (None,)], "key string")
    snapshot_df = spark.read.parquet(f"{tmp_path}/00000001-snapshot")
    required_buckets = (
        snapshot_df.filter("value IN (0, 7, 500)").select("bucket_number").collect()
    )
    # Corrupt all other buckets so the lookup fails if it reads any of them.
    for file in tmp_path.glob("*/*/*/*.parquet"):
        if (int(file.parent.name.partition("=")[2]),) not in required_buckets:
            file.write_text("not Parquet")
    with settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(
            table.matching(keys_df, 3), [("7", -7), ("500", 500), (None, 0)]
        )


def test_temporary_folder_is_deleted_on_exit(spark):
    with session.temporary_folder(spark) as temp_dir:
        assert tables.publish(spark.range(3), temp_dir).count() == 3
    assert temp_dir.startswith(session.get_scratch_root(spark))
    assert not StoredTable(spark, temp_dir).exists()


def make_fake_cluster_session(conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    spark = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch"})
    assert session.new_scratch_path(spark).startswith("hdfs:///scratch/")
    assert spark.sparkContext.getCheckpointDir() == "hdfs:///scratch"


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_scratch_root(make_fake_cluster_session({}))
