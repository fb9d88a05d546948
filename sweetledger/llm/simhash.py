"""Near-duplicate documents by SimHash fingerprints and tables of distances to references.

A document's 64-bit fingerprint sums up the hashes of its word shingles; documents whose
fingerprints differ in few bits are near-duplicates. Comparing every two fingerprints is out
of the question, so

* equal fingerprints are joined first, and one row stands for all of them;
* fingerprints that agree on enough bands of bits meet in one task (any two that differ in at
  most ``most_bits`` bits agree on ``bands - most_bits`` whole bands somewhere);
* each task holds the Hamming distances from its fingerprints to many reference
  fingerprints. By the triangle inequality, two fingerprints whose distances to any one
  reference differ by more than ``most_bits`` cannot be near, which discards nearly all pairs
  with a few byte comparisons; the survivors' own distance is then computed.

Bands shared by very many fingerprints are cut into blocks that meet two by two in separate
tasks. A task returns one link for each fingerprint it could connect, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweetledger.llm.components import components
from sweetledger.llm.groups import whole_groups
from sweetledger.llm.shared import releasing, stored, unused_name, without
from sweetledger.llm.textarrays import LOWER, joined_by_space, pieces, split_words, text_bytes
from sweetledger.operators.ordering import materialize

REFERENCES = np.random.default_rng(11).integers(0, 2**64, 24, dtype=np.uint64)
BLOCK = 4096


def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42, row: str | None = None) -> DataFrame:
    """(doc_id, fingerprint as long) of each text, A-Z lower-cased.

    ``row`` may name a column with a number for each row, which is then returned too, as row.

    A bit is set if it is set in over half of the shingles' XXH64 hashes. A text with fewer
    words than a shingle is hashed whole; one without words has fingerprint 0.
    """
    ids = {"doc_id": "doc_id"} | ({"row": row} if row else {})

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 1 << 19):
                found = fingerprint_texts(part.column("text"), shingle, seed)
                yield pa.RecordBatch.from_arrays([*map(part.column, ids), pa.array(found.view(np.int64))], [*ids, "fingerprint"])

    columns = [F.col(column).cast("long").alias(name) for name, column in ids.items()]
    return docs.select(*columns, F.col("text").cast("string")).mapInArrow(releasing(of), ", ".join(f"{name} long" for name in [*ids, "fingerprint"]))


def fingerprint_texts(texts: pa.Array, shingle: int, seed: int) -> np.ndarray:
    raw, at = text_bytes(texts)
    words = joined_by_space(split_words(LOWER[raw], at))
    count = np.where(words.counts == 0, 0, np.maximum(words.counts - shingle + 1, 1))
    filled = np.flatnonzero(count)
    first = np.cumsum(count) - count
    within = np.arange(int(count.sum())) - np.repeat(first, count)
    begin = np.repeat(words.first[:-1], count) + within
    last = np.minimum(begin + shingle, np.repeat(words.first[1:], count)) - 1
    data, digest = words.raw.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(data[a:b], seed) for a, b in zip(words.start[begin].tolist(), words.end[last].tolist(), strict=True)),
        np.uint64,
        len(begin),
    )
    result = np.zeros(len(count), np.uint64)
    if len(filled):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, first[filled], axis=0, dtype=np.int32)
        majority = np.packbits(2 * ones > count[filled, None], axis=1, bitorder="little")
        result[filled] = np.ascontiguousarray(majority).view("<u8")[:, 0]
    return result


def _band_masks(bands: int, agree: int) -> list[int]:
    """For every choice of ``agree`` out of ``bands`` bands, a mask of their bits (signed)."""
    edge = [round(64 * i / bands) for i in range(bands + 1)]
    band = [(1 << b) - (1 << a) for a, b in zip(edge, edge[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(band, agree)]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def near_links(prints: DataFrame, most_bits: int = 4, bands: int = 7) -> DataFrame:
    """Links (a, b) that connect the ``node`` ids of all fingerprints within ``most_bits``.

    ``prints`` has one row per distinct fingerprint: fingerprint long, node long. Every two
    near fingerprints are connected through links, though not always by one of their own.
    """
    masks = _band_masks(bands, bands - most_bits)
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)]
    keyed = prints.select("fingerprint", "node", F.explode(F.array(*keys)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    met = (
        keyed.join(shared, "key")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("fingerprint", "node", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"))
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "key"):
            key, found, node = (group.column(c).to_numpy() for c in ("key", "fingerprint", "node"))
            a, b = link_groups(key, found.view(np.uint64), node, most_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return met.repartition("key").sortWithinPartitions("key").mapInArrow(releasing(linked), "a long, b long").distinct()


def link_groups(key: np.ndarray, prints: np.ndarray, node: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Join near fingerprints that share a key; return each joined node with its group's first.

    Rows are compared with the 1st, 2nd, ... row after them. Pairs that are connected already
    are passed over, so a dense group costs little more than its size.
    """
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    parent = np.arange(len(key))

    def roots(of: np.ndarray) -> np.ndarray:
        up = parent[of]
        while (parent[up] != up).any():
            up = parent[up]
        return up

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    left, step = np.arange(len(key)), 0
    while len(left):
        step += 1
        left = left[left + step < len(key)]
        left = left[key[left] == key[left + step]]
        apart = left[roots(left) != roots(left + step)]
        for some in range(0, table.shape[1], 8):
            columns = slice(some, some + 8)
            apart = apart[np.abs(table[apart, columns] - table[apart + step, columns]).max(axis=1, initial=0) <= most_bits]
        near = apart[np.bitwise_count(prints[apart] ^ prints[apart + step]) <= most_bits]
        for i in near.tolist():
            a, b = root(i), root(i + step)
            parent[max(a, b)] = min(a, b)
    top = roots(np.arange(len(key)))
    joined = np.flatnonzero(top != np.arange(len(key)))
    return node[joined], node[top[joined]]


def near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint long, component_id) for each row of ``docs`` (doc_id, text, ...).

    component_id is the smallest doc_id that the document reaches over links of at most
    ``most_bits`` differing bits, itself included. Null and empty texts have fingerprint 0 and
    link like any other. Repeated rows are returned as often as they occur. Rows without a
    doc_id get the component of their fingerprint. Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle, seed))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    found = components(near_links(distinct.filter("node is not null"), most_bits))
    placed = distinct.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(placed, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4, row: str | None = None) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, one with the smallest doc_id.

    Different texts may share a doc_id; each is judged by itself. Rows without a doc_id stay.
    ``row`` may name a column with a lasting number for each row; without it, a numbered copy
    of ``docs`` is stored.
    """
    if row is None:
        row = unused_name(docs, "row")
        numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
        return without_near_duplicates(numbered, shingle, most_bits, row).drop(row)
    prints = materialize(fingerprints(docs, shingle, row=row).filter("doc_id is not null"))
    first = F.min(F.struct("doc_id", "row")).alias("first")
    distinct = materialize(prints.groupBy("fingerprint").agg(first).withColumn("node", F.col("fingerprint")))
    found = components(near_links(distinct, most_bits))
    groups = distinct.join(found, "node", "left").groupBy(F.coalesce("component", "node").alias("component")).agg(F.min("first").alias("first"))
    dropped = prints.join(groups.select("first.row"), "row", "left_anti").select(F.col("row").alias(row))
    return without(docs, row, stored(dropped, "near"))


def document_fingerprint_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return near_duplicates(docs, shingle=4, most_bits=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
