"""Run one job over a workbook folder and write its result.

    python -m sweetledger JOB WORKBOOK_DIR OUTPUT_DIR [--format parquet|csv|json] [--show N]
                          [--param NAME=VALUE ...]

JOB is any job in ``sweetledger.plans`` (``python -m sweetledger --list`` lists them).
``--param`` sets a job parameter, read by the type of its default: dates as YYYY-MM-DD,
numbers, and lists as comma-separated text (e.g. ``--param selected=Trufas,Bolos``).

    python -m sweetledger ingest EXPORT_DIR TYPED_DIR            load an export's CSV or JSON files
    python -m sweetledger refresh TABLE_DIR BATCH ...            add batches of cost lines to a cost table
    python -m sweetledger stream costs|sales|dashboard ARRIVING_DIR TABLE_DIR PROGRESS_DIR
                          [--workbook DIR] [--every "1 minute"]  keep a table current with arriving files

``stream`` takes what has arrived and ends, or goes on with ``--every``. The dashboard also
needs the workbook that holds the catalogue.

The session comes from ``SparkSession.builder`` (configure it with spark-submit or
spark-defaults); the session time zone is pinned to UTC.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from sweetledger.plans import catalogue, costs, exports, margins, merges, pages, purchasing, sales
from sweetledger.plans.refresh import refresh_recipe_cost_table
from sweetledger.sources.ingest import ingest_workbook
from sweetledger.sources.table_source import TABLE_SCHEMAS
from sweetledger.sources.workbook import POSITION, WORKBOOK_TABLES, Workbook
from sweetledger.streaming.costs import start_recipe_cost_stream
from sweetledger.streaming.sales import start_dashboard_kpis_stream, start_sales_by_day_stream


def jobs() -> dict:
    """Every ``(spark, workbook_dir)`` job, by name."""
    found = {}
    for module in (costs, catalogue, sales, margins, purchasing, pages, exports, merges):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "workbook_dir"] and rest_optional:
                found[name] = fn
    return found


def parse_params(fn, pairs: list[str]) -> dict:
    """Job keyword arguments from NAME=VALUE pairs, typed by each parameter's default."""
    params = inspect.signature(fn).parameters
    out = {}
    for pair in pairs:
        name, _, text = pair.partition("=")
        if name not in params or name in ("spark", "workbook_dir"):
            raise SystemExit(f"{fn.__name__} has no parameter {name!r}")
        default = params[name].default
        if isinstance(default, dt.date):
            out[name] = dt.date.fromisoformat(text)
        elif isinstance(default, bool):
            out[name] = text.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            out[name] = int(text)
        elif isinstance(default, float):
            out[name] = float(text)
        elif isinstance(default, (list, tuple)):
            out[name] = [v for v in text.split(",")] if text else []
        else:
            out[name] = text
    return out


def _session(name: str) -> SparkSession:
    spark = SparkSession.builder.appName(f"sweetledger-{name}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ingest(argv: list[str]) -> int:
    """Load an exported workbook; returns 1 if any of its tabs failed."""
    parser = argparse.ArgumentParser(prog="sweetledger ingest")
    parser.add_argument("export_dir")
    parser.add_argument("typed_dir")
    args = parser.parse_args(argv)
    report = ingest_workbook(_session("ingest"), args.export_dir, args.typed_dir, WORKBOOK_TABLES, POSITION, blank_as_null=True).collect()
    for tab in report:
        print(f"{tab['table_name']:20s} {tab['status']:8s} {tab['row_count'] if tab['status'] == 'ok' else tab['error']}")
    return int(any(tab["status"] != "ok" for tab in report))


def refresh(argv: list[str]) -> int:
    """Add batches of cost lines to a stored cost table; batches added before are passed over."""
    parser = argparse.ArgumentParser(prog="sweetledger refresh")
    parser.add_argument("table_dir")
    parser.add_argument("batches", nargs="+")
    args = parser.parse_args(argv)
    print(refresh_recipe_cost_table(_session("refresh"), args.batches, args.table_dir).count(), "recipes")
    return 0


def stream(argv: list[str]) -> int:
    """Keep a table current with the Parquet files that arrive in a folder."""
    parser = argparse.ArgumentParser(prog="sweetledger stream")
    parser.add_argument("what", choices=["costs", "sales", "dashboard"])
    parser.add_argument("arriving_dir")
    parser.add_argument("table_dir")
    parser.add_argument("progress_dir")
    parser.add_argument("--workbook", help="the workbook with the catalogue, for the dashboard")
    parser.add_argument("--every", help="go on, with a batch at this interval")
    args = parser.parse_args(argv)
    if args.what == "dashboard" and not args.workbook:
        parser.error("the dashboard needs --workbook")
    spark = _session(f"stream-{args.what}")
    schema = StructType.fromDDL(TABLE_SCHEMAS["recipe_lines" if args.what == "costs" else "daily_sales"])
    timing = {"available_now": False, "interval": args.every} if args.every else {}
    folders = (args.table_dir, args.progress_dir)
    if args.what == "costs":
        query = start_recipe_cost_stream(spark, args.arriving_dir, schema, *folders, **timing)
    elif args.what == "sales":
        query = start_sales_by_day_stream(spark, args.arriving_dir, schema, *folders, **timing)
    else:
        query = start_dashboard_kpis_stream(spark, args.arriving_dir, schema, lambda: Workbook(spark, args.workbook).table("products"), *folders, **timing)
    query.awaitTermination()
    return 0


TASKS = {"ingest": ingest, "refresh": refresh, "stream": stream}


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in TASKS:
        return TASKS[argv[0]](argv[1:])
    parser = argparse.ArgumentParser(prog="sweetledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("workbook_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=0, help="also print the first N rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--param", action="append", default=[], help="job parameter NAME=VALUE")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not (args.workbook_dir and args.output_dir):
        parser.error(f"unknown job {args.job!r} or missing folders (see --list)")

    spark = _session(args.job)
    job = registry[args.job]
    result = job(spark, args.workbook_dir, **parse_params(job, args.param))
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        from sweetledger.sources.csv_files import CSV_WRITE_OPTIONS

        writer = writer.options(**CSV_WRITE_OPTIONS)
    writer.format(args.format).save(args.output_dir)
    if args.show:
        spark.read.format(args.format).load(args.output_dir).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
