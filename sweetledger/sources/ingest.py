"""Loading a workbook exported as CSV or JSON files into typed tables.

Each tab is a folder ``<export_dir>/<name>.csv`` or ``<export_dir>/<name>.json`` (JSON
Lines). Cells are read as text, then every column gets a type from one aggregate pass
over the tab: ``bigint`` when every non-null cell is a whole number, ``double`` when every
one is a plain number (or a NaN/Infinity token), ``date`` or ``timestamp`` when every one
parses in the export formats, else ``string``. A blank cell makes a column text, as in the
spreadsheet. The typed tab gets ``_row``, its 1-based position in the tab's stated order,
and is written as Parquet. A tab that cannot be read or typed is recorded as failed and
the load carries on.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweetledger.operators.ordering import materialize, with_position
from sweetledger.parallel import DEFAULT_CONCURRENCY, run_all
from sweetledger.sources.csv_files import DATE_FORMAT, TIMESTAMP_FORMAT

_FLOAT_TOKENS = ("NaN", "Infinity", "-Infinity")
REPORT_SCHEMA = (
    "table_name string, format string, status string, row_count bigint, columns string, path string, error string"
)


def read_text_tab(spark: SparkSession, path: str, fmt: str, blank_as_null: bool = False) -> DataFrame:
    """A tab's cells as text, columns in the file's order.

    A blank CSV field reads as '' (as a spreadsheet cell would) unless ``blank_as_null``.
    """
    if fmt == "csv":
        df = spark.read.options(
            header="true", quote='"', escape='"', multiLine="true",
            ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", mode="FAILFAST",
        ).csv(path)
        if blank_as_null:
            return df
        # A CSV file has no nulls, only empty cells; Spark reads them as null.
        return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])
    df = spark.read.option("primitivesAsString", "true").option("mode", "FAILFAST").json(path)
    # JSON inference sorts fields by name; the first record gives the written order.
    first = spark.read.text(path).limit(1).collect()
    order = list(json.loads(first[0][0]).keys()) if first else []
    names = [c for c in order if c in df.columns] + sorted(c for c in df.columns if c not in order)
    return df.select(*names)


# Cell grammars with surrounding white space allowed, so no trimmed copy is built.
_PADDED_INTEGER = r"^\s*[+-]?[0-9]+\s*$"
_PADDED_NUMBER = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"
# Shapes checked before parsing, so only date-like cells pay for a parse.
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"


def infer_types(df: DataFrame) -> dict[str, str]:
    """Spark type name per text column, from one aggregate pass.

    Rows are unpivoted into (column, cell) pairs and aggregated per column, so the
    aggregate stays five small expressions that Spark compiles into generated code, and
    the partial aggregate leaves one row per column per task. The tests are ordered from
    cheap to dear and ``AND`` stops at the first failure, so a text cell is rejected by
    its first character and only date-shaped cells are parsed.
    """
    cells = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"`{c}`").alias("v")) for i, c in enumerate(df.columns)])
        ).alias("x")
    ).select("x.*")
    c = F.col("v")
    present = c.isNotNull()
    is_num = c.rlike(_PADDED_NUMBER) | c.isin(*_FLOAT_TOKENS)
    is_int = is_num & c.rlike(_PADDED_INTEGER)
    is_date = (
        (F.length(c) == 10) & (F.substring(c, 5, 1) == "-") & c.rlike(_DATE_SHAPE)
        & F.try_to_timestamp(c, F.lit(DATE_FORMAT)).isNotNull()
    )
    is_ts = (
        (F.length(c) >= 20) & (F.substring(c, 11, 1) == "T") & c.rlike(_TIMESTAMP_SHAPE)
        & F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT)).isNotNull()
    )
    counts = {
        r["i"]: r
        for r in cells.groupBy("i")
        .agg(
            F.count(c).alias("n"),
            F.count_if(present & ~is_int).alias("not_int"),
            F.count_if(present & ~is_num).alias("not_num"),
            F.count_if(present & ~is_date).alias("not_date"),
            F.count_if(present & ~is_ts).alias("not_ts"),
        )
        .collect()
    }
    kinds = {}
    for i, name in enumerate(df.columns):
        r = counts.get(i)
        if r is None or r["n"] == 0:
            kinds[name] = "string"
        elif r["not_int"] == 0:
            kinds[name] = "bigint"
        elif r["not_num"] == 0:
            kinds[name] = "double"
        elif r["not_date"] == 0:
            kinds[name] = "date"
        elif r["not_ts"] == 0:
            kinds[name] = "timestamp"
        else:
            kinds[name] = "string"
    return kinds


def apply_types(df: DataFrame, kinds: Mapping[str, str]) -> DataFrame:
    cols = []
    for name in df.columns:
        c, kind = F.col(f"`{name}`"), kinds[name]
        if kind == "timestamp":
            c = F.to_timestamp(c, TIMESTAMP_FORMAT)
        elif kind == "date":
            c = F.to_date(c, DATE_FORMAT)
        elif kind in ("bigint", "double"):
            c = F.regexp_replace(c, r"^\s+|\s+$", "").cast(kind)
        cols.append(c.alias(name))
    return df.select(*cols)


def ingest_workbook(
    spark: SparkSession,
    export_dir: str,
    out_dir: str,
    tables: Sequence[str],
    positions: Mapping[str, Sequence[str]],
    blank_as_null: bool = False,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Type every exported tab, write it under ``out_dir/<name>``, report each tab.

    With ``blank_as_null`` a blank cell is a missing value; otherwise it is text, which
    keeps its column from becoming numeric. Up to ``concurrency`` tabs load at once.
    """
    def load(name: str) -> tuple:
        fmt = next((f for f in ("csv", "json") if _resolves(spark, f"{export_dir}/{name}.{f}")), None)
        if fmt is None:
            return (name, None, "failed", None, None, None, "no csv or json export found")
        try:
            text = read_text_tab(spark, f"{export_dir}/{name}.{fmt}", fmt, blank_as_null)
            # Parse the text once; type inference and positioning both read the result.
            text = materialize(text)
            kinds = infer_types(text)
            typed = apply_types(text, kinds)
            order = [c for c in positions.get(name, []) if c in typed.columns]
            if order:
                typed = with_position(typed, order, "_row")
            target = f"{out_dir}/{name}"
            typed.write.mode("errorifexists").parquet(target)
            rows = spark.read.parquet(target).count()
            cols = ", ".join(f"{c}:{kinds[c]}" for c in text.columns)
            return (name, fmt, "ok", rows, cols, target, None)
        except Exception as exc:  # a broken tab is reported, the others still load
            return (name, fmt, "failed", None, None, None, f"{type(exc).__name__}: {exc}")

    report = run_all([lambda n=name: load(n) for name in tables], concurrency)
    return spark.createDataFrame(report, REPORT_SCHEMA)


def _resolves(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names readable files."""
    try:
        spark.read.format("text").load(path).schema
    except Exception:
        return False
    return True


def write_json_tab(df: DataFrame, path: str, order: Sequence[str]) -> str:
    """Export a tab as JSON Lines in position order, nulls written out explicitly."""
    df.orderBy(*order).write.mode("errorifexists").option("ignoreNullFields", "false").option(
        "timestampFormat", TIMESTAMP_FORMAT
    ).option("dateFormat", DATE_FORMAT).json(path)
    return path

