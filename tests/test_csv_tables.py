"""CSV exports keep every value, and faulty rows are set aside with the reason. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.plans import ingest
from shelfwise.sources import RETAIL_SCHEMAS, load_tables
from shelfwise.sources.csv_tables import mark_unreadable, quarantined_rows, read_csv_text, readable_rows, value_of, write_csv

TEXTS = ["", None, " a ", "\t", 'say "x"', 'x"', '"', '""', "a,b", "l1\nl2", "l1\r\nl2", "\n", "\\", 'a\\"b', "\\N", "null", "é ü 漢 😀", "#c"]


def test_every_text_comes_back(spark, tmp_path):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    rows = [(i, t, u) for i, (t, u) in enumerate(zip(TEXTS, reversed(TEXTS)))] + [(None, None, None), (None, "", "")]
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "t.csv"))
    marked = mark_unreadable(read_csv_text(spark, str(tmp_path / "t.csv"), schema), schema)
    assert quarantined_rows(marked).count() == 0
    assert sorted(map(tuple, readable_rows(marked, schema).collect()), key=repr) == sorted(rows, key=repr)


def test_large_tables_are_written_in_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shelfwise.sources.csv_tables.FILE_ROWS", 30)
    write_csv(spark.range(100).coalesce(1), str(tmp_path / "t.csv"))
    assert len(list((tmp_path / "t.csv").glob("*.csv"))) == 4
    assert read_csv_text(spark, str(tmp_path / "t.csv"), spark.range(1).schema).distinct().count() == 100


def test_faulty_records_are_kept_as_written(spark, tmp_path):
    (tmp_path / "r.csv").write_text(
        'order_item_id,quantity_returned,refund_amount\n1,2,3.50\n2,,\n3,x,1.005\n4,1.5,"1,00"\n5,1\n6,1,2,3\n7,99999999999999999999,0.10\n8,"",1\n'
    )
    schema = RETAIL_SCHEMAS["order_returns"]
    marked = mark_unreadable(read_csv_text(spark, str(tmp_path / "r.csv"), schema), schema)
    assert sorted(map(tuple, readable_rows(marked, schema).collect())) == [(1, 2, Decimal("3.50")), (2, None, None)]
    aside = {r["order_item_id"]: r for r in quarantined_rows(marked).collect()}
    both = ["quantity_returned", "refund_amount"]
    assert {k: r["unreadable"] for k, r in aside.items()} == {"3": both, "4": both, "5": [], "6": [], "7": both[:1], "8": both[:1]}
    assert (aside["3"]["refund_amount"], aside["3"]["reason"]) == ("1.005", "unreadable: quantity_returned, refund_amount")
    assert (aside["6"]["record"], aside["6"]["reason"]) == ("6,1,2,3", "wrong number of fields")


def test_other_headers_are_an_error(spark, tmp_path):
    (tmp_path / "c.csv").write_text("city,customer_id\nLyon,1\n")
    with pytest.raises(Exception, match="header"):
        read_csv_text(spark, str(tmp_path / "c.csv"), RETAIL_SCHEMAS["customers"]).collect()


@pytest.mark.parametrize("text,kind,want", [
    ("12", "bigint", 12), ("-3", "bigint", -3), ("1.0", "bigint", None), ("5\n", "bigint", None), ("", "bigint", None),
    ("1.50", "decimal(12,2)", Decimal("1.50")), ("1.500", "decimal(12,2)", Decimal("1.50")), ("1.505", "decimal(12,2)", None), ("10000000000", "decimal(12,2)", None),
    ("2025-02-28", "date", dt.date(2025, 2, 28)), ("2025-02-30", "date", None), ("2025", "date", None),
    ("2025-01-01 10:00:00.123456", "timestamp_ntz", dt.datetime(2025, 1, 1, 10, 0, 0, 123456)), ("2025-01-01", "timestamp_ntz", None), ("2025-01-01T24:00:00", "timestamp_ntz", None),
])
def test_only_whole_values_are_read(spark, text, kind, want):
    of = T.StructType.fromDDL(f"x {kind}")[0].dataType
    assert spark.range(1).select(value_of(F.lit(text), of)).first()[0] == want


def test_loading_again_replaces_the_tables(spark, small_location, tmp_path):
    for name, table in load_tables(spark, small_location).items():
        write_csv(table, str(tmp_path / f"{name}.csv"))
    for _ in range(2):
        found = ingest.load_csv_exports(spark, str(tmp_path), output=str(tmp_path / "out"), database="imported_test").collect()
    assert len(found) == sum(len(s) for s in RETAIL_SCHEMAS.values())
    assert all(r["rows_read"] == r["rows_loaded"] and r["unreadable"] == 0 for r in found)
    for name, table in load_tables(spark, small_location).items():
        loaded = spark.table(f"imported_test.{name}")
        assert loaded.exceptAll(table).count() == table.exceptAll(loaded).count() == 0
