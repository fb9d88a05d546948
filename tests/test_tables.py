"""Keyed tables change in one step: a stop or another writer leaves no part of a merge."""

import pytest

from sweetledger.plans.refresh import refresh_recipe_cost_table
from sweetledger.sources.tables import KeyedTable

ROWS = "k long, v string"
LINES = "row_no long, recipe string, qty string, unit_price string"


def rows_of(table):
    return sorted((r["k"], r["v"]) for r in table.read().collect())


def test_a_merge_stopped_before_publishing_leaves_the_old_rows(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"], buckets=2)
    table.upsert(spark.createDataFrame([(i, "old") for i in range(20)], ROWS))

    def stop(self, version):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(KeyedTable, "_publish", stop)
        table.upsert(spark.createDataFrame([(i, "new") for i in range(10)], ROWS))
    again = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    assert rows_of(again) == [(i, "old") for i in range(20)]
    again.upsert(spark.createDataFrame([(3, "new")], ROWS))
    assert rows_of(table) == [(i, "new" if i == 3 else "old") for i in range(20)]


def test_a_reader_keeps_the_version_it_opened(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"], buckets=2)
    table.upsert(spark.createDataFrame([(1, "old")], ROWS))
    before = table.read()
    table.upsert(spark.createDataFrame([(1, "new"), (2, "new")], ROWS))
    assert [tuple(r) for r in before.collect()] == [(1, "old")]


def test_a_merge_starts_again_when_another_was_faster(spark, tmp_path):
    ours, theirs = (KeyedTable(spark, str(tmp_path / "t"), ["k"], buckets=1) for _ in range(2))
    ours.upsert(spark.createDataFrame([(1, "a")], ROWS))
    tries = []

    def add(current, new):
        if not tries:
            theirs.upsert(spark.createDataFrame([(2, "theirs")], ROWS))
        tries.append(1)
        return current.select("k", "v").unionByName(new)

    ours.merge(spark.createDataFrame([(3, "ours")], ROWS), add)
    assert len(tries) == 2
    assert rows_of(ours) == [(1, "a"), (2, "theirs"), (3, "ours")]


def test_batches_count_once_in_whatever_order_they_return(spark, tmp_path):
    table, paths = str(tmp_path / "table"), {}
    for name, price in (("a", "2"), ("b", "10")):
        paths[name] = str(tmp_path / name)
        spark.createDataFrame([(ord(name), "Bolo", "1", price)], LINES).write.parquet(paths[name])
    for name in "aba":
        costs = refresh_recipe_cost_table(spark, [paths[name]], table)
    assert [(int(r["total_cost"]), r["line_count"]) for r in costs.collect()] == [(12, 2)]


def test_an_empty_batch_is_noted_too(spark, tmp_path):
    path, table = str(tmp_path / "none"), str(tmp_path / "table")
    spark.createDataFrame([], LINES).write.parquet(path)
    assert refresh_recipe_cost_table(spark, [path], table).count() == 0
    assert KeyedTable(spark, table, ["recipe"]).applied("files", [path, "other"]) == {path}


def test_an_upsert_shuffles_each_row_once(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"], buckets=2)
    table.upsert(spark.createDataFrame([(1, "old")], ROWS))
    plans, merge = [], KeyedTable.merge

    def watched(self, updates, combine, *batch):
        def planned(current, new):
            result = combine(current, new)
            assert "_bucket" in result.columns  # placed already: nothing is shuffled again to be written
            plans.append(result._jdf.queryExecution().executedPlan().toString())
            return result

        merge(self, updates, planned, *batch)

    monkeypatch.setattr(KeyedTable, "merge", watched)
    table.upsert(spark.createDataFrame([(1, "new"), (1, "new"), (2, "new")], ROWS))
    assert [plan.count("Exchange") for plan in plans] == [1]
    assert rows_of(table) == [(1, "new"), (2, "new")]


def test_a_null_key_is_replaced_like_any_other(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"], buckets=2)
    for value in ("old", "new"):
        table.upsert(spark.createDataFrame([(None, value), (1, value)], ROWS))
    assert sorted(r["v"] for r in table.read().collect()) == ["new", "new"]
