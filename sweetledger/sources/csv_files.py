"""CSV export and typed CSV import.

Export writes a header row, the columns in table order and the rows in position order.
Fields holding a comma, a quote or a line break are quoted with inner quotes doubled;
'' and null both become bare empty fields; leading and trailing spaces are kept.
Timestamps keep microseconds so a read back gives equal values.

The output is a folder of part files whose names follow the position order, each with the
header row; it is never funnelled through one task, so it scales with the data and the
files can be read back in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
}

CORRUPT_COLUMN = "_corrupt_record"


def write_csv(df: DataFrame, path: str, order_by: Sequence[str | Column] = ()) -> str:
    """Write ``df`` as CSV part files under ``path`` in ``order_by`` order; returns path."""
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Parse CSV files written by ``write_csv`` with a declared schema.

    Returns the schema's columns plus ``_corrupt_record``: null for lines that fit the
    schema, the raw line for lines that do not. Text fields read '' as null, since the file
    cannot tell them apart. ``multi_line`` keeps quoted line breaks inside one record; it
    reads each file in one task, which is why exports are written as many part files.
    Spark cannot evaluate a query that reads only ``_corrupt_record``, so save the parsed
    rows (``import_csv``) before counting rejects.
    """
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT_COLUMN, StringType())])
    return (
        spark.read.schema(with_corrupt)
        .options(
            header="true",
            quote='"',
            escape='"',
            multiLine=str(multi_line).lower(),
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=CORRUPT_COLUMN,
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            timestampFormat=TIMESTAMP_FORMAT,
            dateFormat=DATE_FORMAT,
            encoding="UTF-8",
        )
        .csv(path)
    )


QUARANTINE_FLAG = "_quarantined"


def import_csv(
    spark: SparkSession, path: str, schema: StructType, table_dir: str, multi_line: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Parse CSV with a declared schema and store it in one pass.

    The parsed lines are written once to ``table_dir``, partitioned by ``_quarantined``:
    typed rows under ``false`` and lines that do not fit under ``true`` (their raw text in
    ``_corrupt_record``). Returns ``(rows, rejects)`` read back from the stored table.
    """
    parsed = read_csv_typed(spark, path, schema, multi_line)
    parsed.withColumn(QUARANTINE_FLAG, F.col(CORRUPT_COLUMN).isNotNull()).write.mode(
        "errorifexists"
    ).partitionBy(QUARANTINE_FLAG).parquet(table_dir)
    stored = spark.read.schema(
        StructType(list(parsed.schema.fields) + [StructField(QUARANTINE_FLAG, BooleanType())])
    ).parquet(table_dir)
    rows = stored.filter(~F.col(QUARANTINE_FLAG)).select(*[f.name for f in schema.fields])
    rejects = stored.filter(F.col(QUARANTINE_FLAG)).select(CORRUPT_COLUMN)
    return rows, rejects
