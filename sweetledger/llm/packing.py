"""Packing documents into training sequences along a space-filling curve.

Each document's words are hashed into a vector, which a fixed random projection brings down to
a few dimensions. The place of that point on a Hilbert curve is a single number, and documents
with close numbers have much vocabulary in common. Sorted by it, the documents are laid end to
end and cut every ``length`` ids: neighbours on the curve share a sequence, and only the last
sequence of all has padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sweetledger.llm.shared import releasing, stored
from sweetledger.llm.textarrays import LOWER, mix, pieces, split_words, text_bytes, word_hashes
from sweetledger.llm.tokens import packed, tokenizer_json, unpacked, vocabulary

DIMENSIONS, BITS = 4, 12


def projected(texts: pa.Array) -> np.ndarray:
    """A point in [0, 1) ** DIMENSIONS for each text; texts without words lie in the middle.

    Every word has a random sign in every dimension, given by its hash. The signs' mean over
    the text is brought to a common spread and squeezed into the unit cube.
    """
    raw, at = text_bytes(texts)
    words = split_words(LOWER[raw], at)
    bits = mix(word_hashes(words))
    point = np.zeros((len(texts), DIMENSIONS))
    many = np.maximum(words.counts, 1)
    for i in range(DIMENSIONS):
        signs = ((bits >> np.uint64(i)) & np.uint64(1)).astype(np.int64) * 2 - 1
        sums = np.concatenate([[0], np.cumsum(signs)])
        point[:, i] = (sums[words.first[1:]] - sums[words.first[:-1]]) / many
    return np.clip(0.5 + 0.5 * np.tanh(4 * point), 0, 1 - 1e-9)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each point of the unit cube on the Hilbert curve with 2 ** bits cells a side.

    Skilling's method: undo the turns of the curve from the coarsest bit down, then read the
    Gray code off the coordinates' bits.
    """
    x = (points * (1 << bits)).astype(np.int64).T.copy()
    n = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(n):
            turned = (x[i] & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where((x[n - 1] & bit) != 0, bit - 1, 0)
        bit >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for b in reversed(range(bits)):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


def pack(docs: DataFrame, length: int = 4096, end: int = 2, tokenizer: str | None = None) -> DataFrame:
    """One row for each piece of a document in a sequence: doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset, ids (little-endian unsigned 32-bit integers).

    ``docs`` has doc_id and text; a text's ids are closed by ``end``. Null texts count as
    empty. Rows that repeat a doc_id are documents of their own. An empty table gives an empty
    result. Sequences are full but for the last.
    """
    definition = tokenizer_json(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 1 << 20):
                ids, at = vocabulary(definition).encode(part.column("text"), end)
                key = hilbert_keys(projected(part.column("text")))
                columns = [part.column("doc_id"), pa.array(key), pa.array(np.diff(at)), pa.array(packed(ids, at), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "n", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    encoded = texts.mapInArrow(releasing(encode), "doc_id long, key long, n long, ids binary").withColumn("row", F.monotonically_increasing_id())
    encoded = stored(encoded, "encoded")

    # Documents lie in order within a range of the curve; the ranges' totals, one row for each,
    # place them on the whole. A row number breaks ties, so copies spread over several ranges.
    along = encoded.select("key", "row", "n").repartitionByRange("key", "row").withColumn("range", F.spark_partition_id())
    along = stored(along, "along")
    order = Window.partitionBy("range").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, -1)
    totals = sorted(along.groupBy("range").agg(F.sum("n")).collect())
    before = np.cumsum([0, *(n for _, n in totals)]).tolist()
    ranges = along.sparkSession.createDataFrame([(r, b) for (r, _), b in zip(totals, before, strict=False)], "range int, before long")
    placed = along.withColumn("at", F.coalesce(F.sum("n").over(order), F.lit(0))).join(F.broadcast(ranges), "range")
    placed = placed.select("row", (F.col("at") + F.col("before")).alias("at"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, n, raw, at in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n", "ids", "at")), strict=True):
                ids = unpacked(raw, n).astype("<u4")
                edges = [0, *range(length - at % length, n, length), n]
                for a, b in zip(edges, edges[1:], strict=False):
                    piece = ids[a:b].tobytes()
                    rows.append((doc, a, b - a, zlib.crc32(piece), n, (at + a) // length, (at + a) % length, piece))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _PIECES, strict=True)], schema=_PIECES)

    kinds = ", ".join(f"{f.name} {'binary' if f.name == 'ids' else 'long'}" for f in _PIECES)
    return encoded.select("row", "doc_id", "n", "ids").join(placed, "row").drop("row").mapInArrow(releasing(cut), kinds)


_PIECES = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())]
)


def document_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 4096 ids: the place and checksum of each piece."""
    return pack(spark.read.parquet(f"{tables}/documents.parquet"), length=4096, end=2).drop("ids")
