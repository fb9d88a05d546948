"""Brute-force checks: Spark expressions against plain Python readings of the same rules."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from sweetledger.functions.money import brl_text
from sweetledger.functions.numbers import normalize_br_number, parse_plain_decimal
from sweetledger.operators.ordering import with_position

_GRAMMAR = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def python_reading(cell):
    """The cell rule written directly: trim, check the grammar, round, check the width."""
    if cell is None:
        return None
    text = cell.strip(" \t\n\r\f\v")
    if not _GRAMMAR.fullmatch(text):
        return None
    number = Decimal(text)
    if abs(number) >= Decimal(10) ** 13:
        return None
    with localcontext() as ctx:
        ctx.prec = 60
        value = number.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return None if abs(value) >= Decimal(10) ** 12 else value


def python_brazilian(cell):
    if cell is None:
        return None
    text = cell.strip(" \t\n\r\f\v")
    text = re.sub(r"^R\$\s*", "", text)
    if "," in text:
        text = text.replace(".", "").replace(",", ".")
    return python_reading(text)


def random_cells(n: int, seed: int = 7):
    """Made-up cells: well-formed numbers, padded ones and deliberately malformed text."""
    rng = random.Random(seed)
    alphabet = "0123456789" * 3 + "+-.,eE R$ax\t"
    cells = [None, "", " ", "NaN", "Infinity", "-Infinity", "1e20", "999999999999.9999995", "1_000",
             "0x1F", "1d", ".5", "5.", "R$ 1.234,56", " 1.5 ", "2.5E2", "-0.0000005", "1e-100"]
    for _ in range(n):
        kind = rng.random()
        if kind < 0.5:  # mostly well-formed numbers with random width, sign, fraction, exponent
            s = rng.choice(["", "-", "+"]) + str(rng.randint(0, 10 ** rng.randint(1, 14)))
            if rng.random() < 0.6:
                s += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 10)))
            if rng.random() < 0.15:
                s += rng.choice("eE") + rng.choice(["", "-", "+"]) + str(rng.randint(0, 15))
            if rng.random() < 0.2:
                s = " " * rng.randint(1, 2) + s + " " * rng.randint(0, 2)
            cells.append(s)
        else:  # arbitrary short strings over a number-like alphabet
            cells.append("".join(rng.choice(alphabet) for _ in range(rng.randint(1, 8))))
    return cells


def test_plain_number_rule_matches_python(spark):
    cells = random_cells(4000)
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i long, cell string")
    got = {r["i"]: r["v"] for r in df.select("i", parse_plain_decimal("cell").alias("v")).collect()}
    mismatches = [(c, got[i], python_reading(c)) for i, c in enumerate(cells) if got[i] != python_reading(c)]
    assert not mismatches, mismatches[:10]


def test_brazilian_rule_matches_python(spark):
    cells = random_cells(3000, seed=11) + ["R$ 3,50", "1.234,56", "R$3,5", "R$ -1.234,5"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i long, cell string")
    got = {r["i"]: r["v"] for r in df.select("i", normalize_br_number("cell").alias("v")).collect()}
    mismatches = [(c, got[i], python_brazilian(c)) for i, c in enumerate(cells) if got[i] != python_brazilian(c)]
    assert not mismatches, mismatches[:10]


def test_currency_text_matches_python_formatting(spark):
    rng = random.Random(3)
    values = [rng.uniform(-1e7, 1e7) for _ in range(2000)] + [round(rng.uniform(-100, 100), 3) for _ in range(2000)]

    def python_text(v):
        return "R$ " + f"{v:,.2f}".translate(str.maketrans(",.", ".,"))

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v double")
    got = {r["i"]: r["t"] for r in df.select("i", brl_text("v").alias("t")).collect()}
    mismatches = [(v, got[i], python_text(v)) for i, v in enumerate(values) if got[i] != python_text(v)]
    assert not mismatches, mismatches[:10]


def test_positions_equal_a_python_sort(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 50), rng.randint(0, 3), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a long, b long, id long").repartition(7)
    ranked = with_position(df, [F.col("a").desc(), F.col("b"), F.col("id")], "pos").collect()
    expected = {r[2]: p for p, r in enumerate(sorted(rows, key=lambda r: (-r[0], r[1], r[2])), start=1)}
    assert {r["id"]: r["pos"] for r in ranked} == expected


def test_a_hot_order_key_does_not_land_in_one_task(spark):
    # A third of the rows share one order key.
    df = spark.range(60000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"), "id"
    ).repartition(8)
    # Small partitions would be merged by adaptive execution; keep them apart to look.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = with_position(df, ["k"], "pos")
        sizes = [r["n"] for r in ranked.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) > 2 and max(sizes) < 20000
    r = ranked.agg(F.min("pos").alias("lo"), F.max("pos").alias("hi"), F.count_distinct("pos").alias("n")).collect()[0]
    assert (r["lo"], r["hi"], r["n"]) == (1, 60000, 60000)
    assert ranked.filter("k = 0").agg(F.max("pos")).collect()[0][0] == 20000


def test_hot_recipe_totals_are_exact(spark):
    from sweetledger.operators.costing import cost_per_recipe_flagged

    # A third of the lines belong to one recipe.
    rows = [(i, "kit" if i % 3 == 0 else f"r{i % 50}", "2", "0.125") for i in range(30000)]
    df = spark.createDataFrame(rows, "row_no long, recipe string, qty string, unit_price string").repartition(16)
    got = {r["recipe"]: r["total_cost"] for r in cost_per_recipe_flagged(df).collect()}
    assert got["kit"] == Decimal("0.25") * 10000
    assert sum(got.values()) == Decimal("0.25") * 30000


def test_upserts_match_a_dictionary_model(spark, tmp_path):
    from sweetledger.sources.tables import KeyedTable

    rng = random.Random(9)
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"], buckets=4)
    model: dict[int, str | None] = {}
    for step in range(5):
        batch = {}
        for _ in range(rng.randint(1, 40)):
            k = rng.randint(0, 60)
            batch[k] = rng.choice([None, f"v{step}-{k}"])
        table.upsert(spark.createDataFrame(list(batch.items()), "k long, v string"))
        model.update(batch)
        if step == 2:  # a repeated upsert changes nothing
            table.upsert(spark.createDataFrame(list(batch.items()), "k long, v string"))
        assert sorted((r["k"], r["v"]) for r in table.read().collect()) == sorted(model.items())


def test_refresh_survives_a_stop_between_fold_and_progress(spark, tmp_path):
    from sweetledger.operators.costing import cost_per_recipe_flagged
    from sweetledger.plans.refresh import apply_batch, refresh_recipe_cost_table
    from sweetledger.sources.tables import KeyedTable

    rng = random.Random(4)
    # Made-up lines, some malformed, spread over recipes with a hot one.
    rows = [(i, "hot" if i % 3 == 0 else f"r{rng.randint(0, 9)}", str(rng.randint(-2, 9)),
             rng.choice(["1.25", "0.5", "bad", " 2 "])) for i in range(1, 301)]
    lines = spark.createDataFrame(rows, "row_no long, recipe string, qty string, unit_price string")
    cuts = sorted(rng.sample(range(2, 300), 3))
    bounds = [1, *cuts, 301]
    paths = []
    for i in range(4):
        p = str(tmp_path / f"b{i}")
        lines.filter((F.col("row_no") >= bounds[i]) & (F.col("row_no") < bounds[i + 1])).write.parquet(p)
        paths.append(p)
    table_dir = str(tmp_path / "table")
    refresh_recipe_cost_table(spark, paths[:2], table_dir)
    # Stop after folding the third batch but before its progress is recorded.
    apply_batch(KeyedTable(spark, table_dir, ["recipe"]), spark.read.parquet(paths[2]), "files", paths[2])
    result = refresh_recipe_cost_table(spark, paths, table_dir)
    expected = cost_per_recipe_flagged(lines)
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, expected.collect()))


def test_refresh_calls_that_pass_only_new_batches_add_up(spark, tmp_path):
    from sweetledger.plans.refresh import refresh_recipe_cost_table

    schema, table = "row_no long, recipe string, qty string, unit_price string", str(tmp_path / "table")
    for i, rows in enumerate(([(1, "Bolo", "1", "2")], [(2, "Bolo", "1", "3"), (3, "Torta", "2", "2")])):
        path = str(tmp_path / f"day{i}")
        spark.createDataFrame(rows, schema).write.parquet(path)
        for _ in range(2):  # a repeated batch counts once
            costs = refresh_recipe_cost_table(spark, [path], table)
    assert {r["recipe"]: int(r["total_cost"]) for r in costs.collect()} == {"Bolo": 5, "Torta": 4}
