"""Recipe costs kept current while cost lines stream in.

One streaming query reads the cost lines. Each micro-batch is persisted and used twice:
its invalid lines are written to the quarantine table under the stream's and the batch's id, and its
per-recipe figures are folded into the stored cost table (see
``sweetledger.plans.refresh``), touching only the buckets of the recipes it holds.

Both writes are safe to repeat: Spark replays an unfinished micro-batch with the same id
and the same lines after a restart, the quarantine partition of that id is overwritten,
and the stored table passes over the batch if it was the stream's last one. So the source is
read once per batch and no line is lost or counted twice.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sweetledger.operators.costing import cost_line_rejects
from sweetledger.plans.refresh import apply_batch, stored_costs
from sweetledger.sources.tables import KeyedTable


def start_recipe_cost_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_dir: str,
    checkpoint_dir: str,
    quarantine_dir: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Start the cost stream over Parquet files of cost lines arriving in ``source_dir``.

    The stored table at ``table_dir`` ends equal to ``cost_per_recipe_flagged`` over
    every line read; invalid lines go to ``quarantine_dir`` (partitioned by ``stream`` and
    ``batch``). Streams with progress folders of their own may share both tables.
    Progress lives under ``checkpoint_dir``; starting again with the same folders resumes
    after the last committed batch. A batch takes all files that have arrived, or
    ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(source_dir)
    table = KeyedTable(spark, table_dir, ["recipe"])
    stream = sha256(checkpoint_dir.rstrip("/").encode()).hexdigest()[:16]

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if quarantine_dir:
                (
                    cost_line_rejects(batch)
                    .withColumns({"stream": F.lit(stream), "batch": F.lit(batch_id)})
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("stream", "batch")
                    .parquet(quarantine_dir)
                )
            apply_batch(table, batch, stream, str(batch_id))
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_recipe_costs(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored cost table (empty before the first batch)."""
    return stored_costs(spark, table_dir)
