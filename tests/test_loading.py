"""Loading CSV deliveries. The rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from sparkfolio.sources import catalog
from sparkfolio.sources.files import CSV_TEXT
from sparkfolio.sources.loading import inferred_types, load_csv


@pytest.fixture
def table(spark):
    name = f"{catalog.job_database(spark, 'loading')}.orders"
    catalog.create_typed_table(spark, name, "id BIGINT, note STRING, paid DECIMAL(6,2), on_day DATE")
    return name


def _file(tmp_path, text):
    (tmp_path / "part.csv").write_bytes(text.encode())
    return str(tmp_path)


def test_text_survives_whatever_the_headings(spark, table, tmp_path):
    notes = ["plain", "a, b", 'say "hi"', "two\nlines", "cr\r\nlf", "  outer  ", "", None, "\\", 'end\\"', "id", "007", "é"]
    rows = [(i, note, Decimal("1.50"), "03-04-2022") for i, note in enumerate(notes)]
    frame = spark.createDataFrame(rows, "a long, b string, c decimal(6,2), d string").toDF("note", "Id", "on day", "x")
    frame.write.options(**CSV_TEXT).csv(str(tmp_path / "out"))
    assert load_csv(spark, str(tmp_path / "out"), table, "dd-MM-yyyy") == {"loaded": len(notes), "set_aside": 0}
    assert sorted(map(tuple, spark.table(table).collect())) == [(i, n, p, dt.date(2022, 4, 3)) for i, n, p, _ in rows]
    assert not spark.catalog.tableExists(f"{table}_rejected")


def test_rows_that_do_not_fit_are_set_aside(spark, table, tmp_path):
    lines = ["no,text,sum,day", "1,ok,2.50,31-12-2021", "x,bad id,1.00,01-01-2022", "2,places,1.234,01-01-2022",
             "3,size,12345.00,30-02-2022", "4,short", "5,long,1.00,01-01-2022,more", "6,,,", "1.5,part,1,01-01-2022"]
    counts = load_csv(spark, _file(tmp_path, "\n".join(lines)), table, "dd-MM-yyyy")
    assert counts == {"loaded": 2, "set_aside": 6}
    assert sorted(r.id for r in spark.table(table).collect()) == [1, 6]
    rejected = {r.note: (r.misfits, r.id) for r in spark.table(f"{table}_rejected").collect()}
    assert rejected["bad id"] == (["id"], "x") and rejected["part"] == (["id"], "1.5")
    assert rejected["places"] == (["paid"], "2") and rejected["size"] == (["paid", "on_day"], "3")
    assert rejected["short"][0] == ["_unreadable"] and rejected["long"][0] == ["_unreadable"]


def test_inferred_types_follow_the_values(spark, tmp_path):
    path = _file(tmp_path, "No,When,Code\n1,31-12-2021,a1\n2,01-01-2022,7\n")
    assert [tuple(r) for r in inferred_types(spark, path, "dd-MM-yyyy").collect()] == [
        (1, "No", "int"), (2, "When", "date"), (3, "Code", "string"),
    ]


def test_a_column_is_retyped_only_if_no_value_changes(spark, table):
    spark.sql(f"INSERT INTO {table} VALUES (1, '12.50', 1, NULL), (2, NULL, 2, NULL), (3, '7', 3, NULL)")
    changed = catalog.change_column(spark, table, "note", "amount", "decimal(8,2)")
    assert changed.columns == ["id", "amount", "paid", "on_day"]
    assert sorted((r.id, r.amount) for r in changed.collect()) == [(1, Decimal("12.50")), (2, None), (3, Decimal("7.00"))]
    spark.sql(f"INSERT INTO {table} VALUES (4, 0.25, 4, NULL)")
    with pytest.raises(ValueError, match="2 values"):
        catalog.change_column(spark, table, "amount", "amount", "int")
    assert spark.table(table).count() == 4 and not spark.catalog.tableExists(f"{table}_staged")
