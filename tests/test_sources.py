"""Parsing and round-trip tests for CSV and JSON Lines data. All text values are synthetic."""

import csv
import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from doorstep.functions.text import MISSING_TOKENS
from doorstep.plans.documents.queries import export_documents_json, scan_document_fields
from doorstep.schema import PAYMENTS, TABLES, UNPARSED_COL
from doorstep.sources.csv import read_csv, write_csv
from doorstep.sources.csv_records import scan_file_splits
from doorstep.sources.parquet import create_parquet_source
from tests.datasets import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, get_physical_plan, settings, fetch_sql_rows

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "2k",
    "spark.sql.files.openCostInBytes": "1",
}


def read_csv_with_ddl(spark, path, ddl):
    return read_csv(spark, str(path), StructType.fromDDL(ddl))


@pytest.mark.parametrize("spec", [*TABLES, PAYMENTS], ids=lambda spec: spec.name)
def test_csv_round_trip_preserves_values_except_null_tokens(
    spark, messy_dir, tmp_path, spec
):
    raw_df = create_parquet_source(spark, messy_dir)(spec)
    write_csv(raw_df.repartition(3), str(tmp_path / "out"))
    expected = [
        (*(None if value in MISSING_TOKENS else value for value in row.values()), None)
        for row in raw_df.toArrow().to_pylist()
    ]
    assert_same_rows(read_csv(spark, str(tmp_path / "out"), spec.raw_schema), expected)


def test_csv_resolves_columns_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '\N{BOM}n,extra,zip\r\n40.0,x,"007"\r\nNA,y, NA\r\n'.encode()
    )
    df = read_csv_with_ddl(spark, tmp_path, "zip string, n int").drop(UNPARSED_COL)
    assert_same_rows(df, [("007", 40), (" NA", None)])
    with pytest.raises(ValueError, match="lacks the columns city"):
        read_csv_with_ddl(spark, tmp_path, "zip string, city string")


@pytest.mark.parametrize("last_field", ["2", '"2\n"'])
def test_csv_rejects_mismatched_headers(spark, tmp_path, last_field):
    (tmp_path / "a.csv").write_text(f"x,y\n1,{last_field}\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_with_ddl(spark, tmp_path, "x int, y int").collect()


def test_csv_preserves_raw_text_when_cast_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,price\n1.5,2.50\n2,free\n")
    expected = [(None, Decimal("2.50"), '{"n":"1.5"}'), (2, None, '{"price":"free"}')]
    assert_same_rows(
        read_csv_with_ddl(spark, tmp_path, "n int, price decimal(12,2)"), expected
    )


@pytest.mark.parametrize("last_field", ["3", '"3\n"'])
def test_csv_flags_records_with_wrong_field_count(spark, tmp_path, last_field):
    (tmp_path / "a.csv").write_text(f"a,b,unused\n1,2,{last_field}\n4,5\n\n6,7,8,9\n")
    rows = read_csv_with_ddl(spark, tmp_path, "a int, b int").collect()
    unparsed_by_key = {
        row.a: row.unparsed and json.loads(row.unparsed)["record"].strip()
        for row in rows
    }
    assert unparsed_by_key == {1: None, 4: "4,5", 6: "6,7,8,9"}


def test_csv_assigns_missing_line_numbers_in_file_order(spark, tmp_path):
    positions_by_file = {
        "a": range(1, 40),
        "b": range(40, 3_000),
        "c": range(3_000, 3_100),
    }
    for name, positions in positions_by_file.items():
        (tmp_path / f"{name}.csv").write_text(
            "\n".join(["place", *map(str, positions)])
        )
    with settings(spark, SMALL_SPLITS_CONF):
        df = read_csv_with_ddl(spark, tmp_path, "line_no long, place long")
    assert_same_rows(df, [(position, position, None) for position in range(1, 3_100)])


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_reads_multiline_records_across_splits(spark, tmp_path, ending):
    texts = [
        text
        for text in EDGE_CASE_TEXTS
        if text not in MISSING_TOKENS and len(text) < 100
    ]
    texts = [*texts, '"\n"', ',"\r\n\r\n",', "\n"] * 40 + [
        'spans "several", pieces\n' * 300
    ]
    for name in "ab":
        with open(
            tmp_path / f"{name}.csv", "w", encoding="utf-8-sig", newline=""
        ) as file:
            writer = csv.writer(
                file, lineterminator=ending, quoting=csv.QUOTE_NONNUMERIC
            )
            writer.writerows(
                [("text", "n", "again"), *((t, n, t) for n, t in enumerate(texts))]
            )
    with settings(spark, SMALL_SPLITS_CONF):
        assert len(scan_file_splits(spark, str(tmp_path))) > 20
        df = read_csv_with_ddl(
            spark, tmp_path, "line_no long, n int, text string, again string"
        )
    ordered_rows = df.orderBy("line_no").drop("line_no").collect()
    assert ordered_rows == 2 * [(n, text, text, None) for n, text in enumerate(texts)]


def test_csv_preserves_quote_in_unquoted_field_and_rejects_unclosed_quote(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text('a,b\n5" nail,1\n"two\nlines",2\n')
    df = read_csv_with_ddl(spark, tmp_path / "a.csv", "a string, b int")
    assert_same_rows(df, [('5" nail', 1, None), ("two\nlines", 2, None)])
    for name, body in {"b": '"cut,1\nnext,2\n', "c": '"cut,1\n"cut again,2\n'}.items():
        (tmp_path / f"{name}.csv").write_text(f"a,b\n{body}")
        with pytest.raises(Exception, match="quotes do not pair up"):
            read_csv_with_ddl(spark, tmp_path / f"{name}.csv", "a string, b int")


def test_json_lines_export_matches_documents(spark, messy_dir):
    documents = dict(
        fetch_sql_rows(messy_dir, "SELECT order_id, d FROM order_documents d")
    )
    exported_rows = export_documents_json(spark, messy_dir).collect()
    assert_same_rows(
        [json.loads(row.document_json) for row in exported_rows], documents.values()
    )
    for order_id, line, *fields in exported_rows:
        document = documents[order_id]
        assert len(line.splitlines()) == 1
        assert json.loads(line).keys() == document.keys()
        assert fields == [
            document["delivery"]["late"],
            document["payment"]["value"],
            document["review"]["text"],
        ]
    assert any("sin_reseña" in row.document_json for row in exported_rows)


def test_document_scan_prunes_nested_columns(spark, messy_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        read_schema = get_physical_plan(scan_document_fields(spark, messy_dir)).split(
            "ReadSchema"
        )[1]
    assert "review:struct<score:int>" in read_schema
    assert "order_id" not in read_schema


def test_filtering_csv_records_parses_each_value_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,at\nx,2024-01-02 03:04:05\ny,never\nz,NA\n")
    df = read_csv_with_ddl(spark, tmp_path, "name string, at timestamp_ntz")
    valid_df = df.filter(f"{UNPARSED_COL} IS NULL AND at IS NOT NULL")
    assert get_physical_plan(valid_df).count("as timestamp_ntz") == 1
    assert_same_rows(valid_df, [("x", datetime(2024, 1, 2, 3, 4, 5), None)])
