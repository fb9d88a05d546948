"""Compare a job's result with DuckDB SQL over the same Parquet tabs."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABS = ("recipe_lines", "products", "raw_materials", "daily_sales", "billing",
        "daily_summary", "category_summary", "monthly_goals", "raw_material_exports",
        "product_recipes", "ingredient_items")


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _alike(a, b):
    """Equal; doubles may differ in the ninth digit, where rounding parts close neighbours."""
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=2e-8))


def canon(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_matches(df, folder: str, sql: str) -> None:
    cols, expected = duck_rows(folder, sql)
    assert list(df.columns) == cols
    got = canon(tuple(r) for r in df.collect())
    exp = canon(expected)
    assert len(got) == len(exp)
    different = [(a, b) for a, b in zip(got, exp) if not all(map(_alike, a, b))]
    assert not different, different[:3]
