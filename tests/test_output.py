"""Currency text, CSV export and typed CSV import, keyed upserts."""

from __future__ import annotations

import os

import pytest

from sweetledger.functions.money import brl_text
from sweetledger.sources.csv_files import import_csv, write_csv
from sweetledger.sources.tables import KeyedTable


@pytest.mark.parametrize(
    "value,text",
    [(0.0, "R$ 0,00"), (1234567.891, "R$ 1.234.567,89"), (-1234.5, "R$ -1.234,50"), (2.675, "R$ 2,67"),
     (0.125, "R$ 0,12"), (0.005, "R$ 0,01"), (-0.001, "R$ -0,00"), (None, None)],
)
def test_brl_text(spark, value, text):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(brl_text("v")).collect()[0][0] == text


def _csv_lines(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    out = []
    for p in parts:
        with open(os.path.join(folder, p), encoding="utf-8") as fh:
            out.append(fh.read())
    return "".join(out)


def test_csv_quoting_blanks_and_order(spark, out_dir):
    # Made-up cells for the test: quotes, a blank, a null, a comma, padding, a line break.
    df = spark.createDataFrame(
        [(2, 'say "hi"', "", None, "x,y"), (1, " pad ", "a\nb", "c", "d")], "n long, a string, b string, c string, d string"
    )
    path = write_csv(df, f"{out_dir}/out", ["n"])
    text = _csv_lines(path)
    assert text.splitlines()[0] == "n,a,b,c,d"
    assert '1, pad ,"a\nb",c,d' in text
    assert '2,"say ""hi""",,,"x,y"' in text
    assert text.index("1, pad") < text.index("2,")


def test_csv_round_trip_and_quarantine(spark, out_dir):
    import datetime as dt

    from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

    schema = StructType([StructField("id", LongType()), StructField("at", TimestampType()), StructField("note", StringType())])
    at = dt.datetime(2024, 1, 2, 3, 4, 5, 123456, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, at, 'multi\nline, "quoted"'), (2, at, "")], schema)
    path = write_csv(df, f"{out_dir}/rt", ["id"])
    rows, rejects = import_csv(spark, path, schema, f"{out_dir}/t1")
    got = {r["id"]: (r["at"], r["note"]) for r in rows.collect()}
    assert got[1][1] == 'multi\nline, "quoted"' and got[2][1] is None
    assert got[1][0].replace(tzinfo=None) == at.replace(tzinfo=None)
    assert rejects.count() == 0
    # A made-up file with one line that deliberately does not fit the schema.
    with open(f"{out_dir}/bad.csv", "w") as fh:
        fh.write("id,at,note\n1,2024-01-02T03:04:05.000000Z,a\nnot-a-number,x,b\n")
    rows, rejects = import_csv(spark, f"{out_dir}/bad.csv", schema, f"{out_dir}/t2")
    assert rows.count() == 1 and rejects.count() == 1
    assert "not-a-number" in rejects.collect()[0][0]


def test_upsert_replaces_inserts_and_is_idempotent(spark, out_dir):
    table = KeyedTable(spark, f"{out_dir}/t", ["k"], buckets=4)
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, v string")
    table.upsert(first)
    update = spark.createDataFrame([(2, None), (4, "d"), (4, "d")], "k long, v string")
    table.upsert(update)
    table.upsert(update)
    got = sorted((r["k"], r["v"]) for r in table.read().collect())
    assert got == [(1, "a"), (2, None), (3, "c"), (4, "d")]
