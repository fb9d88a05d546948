"""Token ids of a corpus in compressed files, in ascending order of doc_id.

The files are Parquet tables of blocks. Each block holds the ids of some neighbouring documents,
coded with one frequency table for all blocks (see ``rans``), so blocks are read and decoded in
parallel. A checksum guards each block, and checkpoints let a reader start inside it.

  file_no, before       the file's place in the order, and the ids in it before the block
  doc_ids, lengths      the block's documents and their numbers of ids
  words, states, starts the coded ids and their checkpoints
  crc32                 of the three together

Beside the blocks lies the frequency table (id, count).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweetledger.llm import rans
from sweetledger.llm.shared import releasing, shared_folder, stored
from sweetledger.llm.textarrays import pieces
from sweetledger.llm.tokens import encoded_ids, per_text, unpacked

BLOCKS = "file_no int, before long, doc_ids array<long>, lengths array<int>, words binary, states binary, starts binary, crc32 long"


def write_tokens(docs: DataFrame, path: str, end: int = 1, tokenizer: str | None = None) -> None:
    """Write the ids of each text of ``docs`` (doc_id, text), closed by ``end``, under ``path``.

    ``tokenizer`` is the path of a tokenizer that drops white space. Null texts count as empty
    and have the closing id alone. Rows with the same doc_id follow one another, nulls first.
    """
    texts = stored(encoded_ids(docs, end, tokenizer), "encoded")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            now = np.bincount(_joined(batch), minlength=len(total))
            now[: len(total)] += total
            total = now
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "count"])

    counts = texts.select("n", "ids").mapInArrow(releasing(count), "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))
    counts.write.parquet(f"{path}/frequencies")
    table = _table(docs.sparkSession, path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_no, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in pieces(batch, "ids", 1 << 20):
                ids = _joined(part)
                block = rans.encode(ids, table)
                row = [file_no, before, part.column("doc_id").to_pylist(), part.column("n").to_pylist(), *block, rans.checksum(*block)]
                before += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, _ARROW, strict=True)], schema=_ARROW)

    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(releasing(encode), BLOCKS).write.parquet(f"{path}/blocks")


def _joined(batch: pa.RecordBatch) -> np.ndarray:
    """The ids of all rows end to end."""
    rows = zip(batch.column("ids").to_pylist(), batch.column("n").to_pylist(), strict=True)
    return np.concatenate([np.zeros(0, np.uint16), *(unpacked(raw, n) for raw, n in rows)])


_ARROW = pa.schema(
    [("file_no", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32()))]
    + [(name, pa.binary()) for name in ("words", "states", "starts")]
    + [("crc32", pa.int64())]
)


def _table(spark: SparkSession, path: str) -> rans.Table:
    """The frequency table; it has a row for each id of the tokenizer at most."""
    rows = spark.read.schema("id long, count long").parquet(f"{path}/frequencies").collect()
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for row in rows:
        counts[row.id] = row["count"]
    return rans.Table.of_counts(counts)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids binary) of each document: ids as little-endian unsigned 32-bit
    integers, and start the number of ids before them in the whole corpus.

    Fails on a block whose checksum does not match.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    sizes = blocks.groupBy("file_no").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    files = sorted(sizes.collect())  # one row for each file
    starts = dict(zip([f for f, _ in files], np.cumsum([0, *(n for _, n in files)]).tolist(), strict=False))
    table = _table(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = table.ids_by_slot()
        for batch in batches:
            for row in batch.to_pylist():
                block = (row["words"], row["states"], row["starts"])
                if rans.checksum(*block) != row["crc32"]:
                    raise ValueError(f"damaged block: file {row['file_no']}, id {row['before']}")
                at = np.concatenate([[0], np.cumsum(row["lengths"], dtype=np.int64)])
                ids = rans.decode(int(at[-1]), block, table, slots)
                start = pa.array(at[:-1] + row["before"] + starts[row["file_no"]])
                columns = [pa.array(row["doc_ids"], pa.int64()), start, pa.array(per_text(ids, at), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    return blocks.mapInArrow(releasing(decode), "doc_id long, start long, ids binary")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's ids lie in the token files, how many there are, and their CRC-32."""
    path = shared_folder(spark, "tokens")
    write_tokens(spark.read.parquet(f"{tables}/documents.parquet"), path, end=1)
    found = read_tokens(spark, path)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
