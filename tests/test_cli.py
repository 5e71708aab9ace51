"""Test the CLI end to end on a directory of CSV exports."""

import shutil

import pytest

from doorstep.cli import main
from doorstep.schema import LINE_NO_COL, PAYMENTS, TABLES
from doorstep.sources.tables import StoredTable
from tests.support import connect_duckdb, fetch_sql_rows

EXPORT_FILE_PATTERN = "shop_{name}_export.csv"


@pytest.fixture
def doorstep(spark, sample_dir, tmp_path, capsys):
    """Return a CLI runner that reads externally written CSV exports without line numbers."""
    with connect_duckdb(sample_dir) as conn:
        for spec in (*TABLES, PAYMENTS):
            query = f"SELECT * EXCLUDE {LINE_NO_COL} FROM {spec.raw_name} ORDER BY {LINE_NO_COL}"
            conn.execute(
                f"COPY ({query}) TO '{tmp_path}/{EXPORT_FILE_PATTERN.format(name=spec.name)}'"
            )

    def run_cli(*args):
        path_args = [
            "--warehouse",
            f"{tmp_path}/out",
            "--csv",
            str(tmp_path),
            "--pattern",
            EXPORT_FILE_PATTERN,
        ]
        exit_code = main([*args, *path_args], spark)
        return exit_code, "".join(capsys.readouterr())

    return run_cli


def test_commands_end_to_end(spark, doorstep, sample_dir, tmp_path):
    def get_table(name):
        return StoredTable(spark, f"{tmp_path}/out/{name}")

    assert doorstep("run", "--trees", "4")[0] == 0
    stages = {row.stage: row for row in get_table("run_summary").read().collect()}
    ((count, late_pct),) = fetch_sql_rows(
        sample_dir, "SELECT count(*), 100 * avg(late) FROM records"
    )
    assert stages["documents"][1:4] == ("done", count, pytest.approx(late_pct))
    assert stages["model"].auc >= 0.7

    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    shutil.copy(f"{sample_dir}/order_updates.parquet", feed_dir)
    expected_outputs = {
        ("analyze", "--trees", "1"): "macro avg",
        ("train", "--trees", "2"): "weighted avg",
        ("score",): "shipped",
        ("stream", "scores", "--updates", str(feed_dir)): "probability",
        (
            "backfill",
            "--first",
            "2021-02",
            "--last",
            "2021-03",
        ): "Finished 2021-02 2021-03\n",
        ("export", "--output", f"{tmp_path}/json"): f"Exported {count} documents",
        ("update", "--updates", str(feed_dir)): "order_items",
        ("reconcile",): "finding",
        ("register", "market"): "customer_unique_id",
        ("drift",): "baseline_orders",
        ("check",): "orphan_items",
    }
    for command, expected in expected_outputs.items():
        exit_code, output = doorstep(*command)
        assert (exit_code, expected in output) == (0, True), command
    assert get_table("order_documents").count() > count
    latest_version = get_table("order_documents").folder.latest()
    assert doorstep("update", "--updates", str(feed_dir))[0] == 0
    assert get_table("order_documents").folder.latest() == latest_version

    assert doorstep("reset")[0] == 0
    exit_code, output = doorstep("report")
    assert exit_code == 1
    assert "There is no table" in output


def test_failed_quality_gate_returns_nonzero_exit_code(doorstep, tmp_path):
    orders_path = tmp_path / EXPORT_FILE_PATTERN.format(name="orders")
    orders_path.write_text(
        "".join(orders_path.read_text().splitlines(keepends=True)[:500])
    )
    exit_code, output = doorstep("run")
    assert exit_code == 1
    assert "not_run" in output


def test_runs_query_by_name(spark, sample_dir, tmp_path, capsys):
    assert (
        main(["query", "late_by_status", sample_dir, "--output", str(tmp_path)], spark)
        == 0
    )
    assert "delivered" in capsys.readouterr().out
    assert StoredTable(spark, str(tmp_path)).count() > 0


def test_error_message_names_missing_option(spark, capsys):
    assert main(["report"], spark) == 1
    assert "--warehouse" in capsys.readouterr().err
