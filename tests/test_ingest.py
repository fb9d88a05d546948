"""Loading a CSV/JSON workbook export into typed tables with positions."""

from __future__ import annotations

import datetime as dt

from sweetledger.sources.ingest import ingest_workbook


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_ingest_types_positions_and_failures(spark, tmp_path):
    export = tmp_path / "export"
    # Made-up tabs; 'broken' holds a deliberately malformed JSON line.
    _write(export / "sales.csv" / "part-0.csv",
           "sale_id,sold_at,value,note\n"
           "3,2024-01-02T10:00:00.000000Z,10.5,\"a, b\"\n"
           "1,2024-01-01T09:30:00.123456Z,NaN,\n"
           "2,2024-01-01T11:00:00.000000Z,7,\"multi\nline\"\n")
    _write(export / "goals.json" / "part-0.json",
           '{"month":"2024-01-01","goal":100.0}\n{"month":"2024-02-01","goal":null}\n')
    _write(export / "blank.csv" / "part-0.csv", "Data,Qtd,Valor\n01/02/2024,2,10.5\n02/02/2024,,20\n")
    _write(export / "broken.json" / "part-0.json", '{"a": 1}\n{"a": \n')
    report = {
        r["table_name"]: r
        for r in ingest_workbook(
            spark, str(export), str(tmp_path / "typed"),
            ["sales", "goals", "blank", "broken", "missing"],
            {"sales": ["sale_id"], "goals": ["month"]},
        ).collect()
    }
    assert report["sales"]["columns"] == "sale_id:bigint, sold_at:timestamp, value:double, note:string"
    assert report["goals"]["columns"] == "month:date, goal:double"
    assert report["blank"]["columns"] == "Data:string, Qtd:string, Valor:double"
    assert report["broken"]["status"] == "failed" and report["missing"]["status"] == "failed"
    sales = {r["sale_id"]: r for r in spark.read.parquet(report["sales"]["path"]).collect()}
    assert [sales[i]["_row"] for i in (1, 2, 3)] == [1, 2, 3]
    assert sales[2]["note"] == "multi\nline" and sales[3]["note"] == "a, b"
    assert sales[1]["sold_at"].replace(tzinfo=None) == dt.datetime(2024, 1, 1, 9, 30, 0, 123456)
    assert sales[1]["value"] != sales[1]["value"]  # NaN survives
