"""A Merkle tree over a table of documents, with a proof for every row.

Each row is hashed to a leaf. The leaves of a language, in order of doc_id, form a tree in which
every two neighbours are hashed to one node, a last single one too; the languages' roots, null
first, form the tree's top in the same way. H is the SHA-256 of its inputs in a row, digests
as lower-case hex text.

A leaf's place in its tree is found without sorting the leaves. The doc_ids of a language are a
bitmap, merged from all tasks and stored as the 64-bit words that have a bit set. A directory
holds the number of bits before each word, so a doc_id's rank is that number and the bits below
its own. Ranks then key arrays of 4096 slots. One task turns an array into its top node, whatever
the size of the table, and the array's place is the slot of that node one level up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sweetledger.llm.shared import stored

LEVELS = 12  # of a tree in one array
SLOTS = 1 << LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
NODES = "tree string, rank long, size long, node binary"
ARRAYS = "tree string, array long, size long, slots binary, node binary"
#: A path leads from a node to the root: for each level a letter for the side of the sibling
#: (L, R, or - if there is none) and the sibling.
PATHS = "tree string, array long, path binary"


def leaf(columns: tuple[str, ...] = COLUMNS) -> Column:
    """H of the columns' values as text, each after its length in UTF-8 bytes and a colon; null is '-'."""

    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(field, columns)), 256))


def _leaves(docs: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(doc_id, tree, word, bit, leaf): a tree for each language, whose name keeps their order."""
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"), number.alias("_number"), leaf(columns).alias("leaf"))
    place = {"word": F.shiftright("_number", 6), "bit": F.col("_number").bitwiseAND(63).cast("int")}
    return found.withColumns(place).select("doc_id", "tree", "word", "bit", "leaf")


def rank_directory(leaves: DataFrame) -> DataFrame:
    """(tree, word, bits, before, size): the trees' bitmaps, the bits set before each word, and in the whole tree."""
    words = stored(leaves.groupBy("tree", "word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")), "bitmap")
    counted = words.select("tree", F.col("word").alias("key"), F.bit_count("bits").cast("long").alias("n"))
    size = counted.groupBy("tree").agg(F.sum("n").alias("size"))
    before = _sums_before(counted, 58).withColumnRenamed("key", "word")
    return words.join(before, ["tree", "word"]).join(size, "tree")


def _sums_before(counted: DataFrame, bits: int) -> DataFrame:
    """(tree, key, before) from (tree, key, n): the sum over the tree's smaller keys.

    Keys of ``bits`` bits are summed up within groups of a million or so, and the groups' own
    sums in the same way, so no task meets more rows than that at once.
    """
    grouped = counted.withColumn("group", F.shiftright("key", 20) if bits > 20 else F.lit(0))
    smaller = Window.partitionBy("tree", "group").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    within = grouped.select("tree", "key", "group", F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("before"))
    if bits <= 20:
        return within.drop("group")
    groups = grouped.groupBy("tree", F.col("group").alias("key")).agg(F.sum("n").alias("n"))
    earlier = _sums_before(groups, bits - 20).select("tree", F.col("key").alias("group"), F.col("before").alias("earlier"))
    return within.join(earlier, ["tree", "group"]).select("tree", "key", (F.col("before") + F.col("earlier")).alias("before"))


def _ranked(leaves: DataFrame, directory: DataFrame) -> DataFrame:
    """Add rank and size; both are null for a doc_id that the directory does not know."""
    below = F.expr("bit_count(bits & ~shiftleft(-1L, bit))")
    known = F.expr("getbit(bits, bit) = 1")
    found = leaves.join(directory, ["tree", "word"], "left")
    return found.withColumn("rank", F.when(known, F.col("before") + below)).select("doc_id", "tree", "rank", "size", "leaf")


def _h(*inputs: bytes) -> bytes:
    return sha256(b"".join(inputs)).hexdigest().encode()


def _levels(slots: bytes, size: int) -> list[list[bytes]]:
    """An array's nodes as hex, from its slots up to its top. ``size`` counts the nodes of the
    whole tree at the slots' level; where other arrays follow, single nodes are hashed up too."""
    hexed = slots.hex().encode()
    levels = [[hexed[i : i + 64] for i in range(0, len(hexed), 64)]]
    for _ in range(min(LEVELS, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([_h(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def _path(levels: list[list[bytes]], slot: int) -> bytes:
    """From a slot to the top of its array."""
    steps = []
    for level in levels[:-1]:
        other = slot ^ 1
        steps.append((b"R" if other > slot else b"L") + level[other] if other < len(level) else b"-")
        slot >>= 1
    return b"".join(steps)


def _siblings(path: bytes) -> Iterator[tuple[bytes, bytes]]:
    at = 0
    while at < len(path):
        end = at + (1 if path[at : at + 1] == b"-" else 65)
        yield path[at : at + 1], path[at + 1 : end]
        at = end


def fold(node: bytes, path: bytes) -> bytes:
    """The root that a node (hex) and its path lead to."""
    for side, other in _siblings(path):
        node = _h(node, other) if side == b"R" else _h(other, node)
    return node


def _arrays(nodes: DataFrame) -> list[DataFrame]:
    """The trees' arrays (ARRAYS), level by level, from NODES. The last level has one for each tree."""

    def fill(table: pa.Table) -> pa.Table:
        slot = table.column("rank").to_numpy() % SLOTS
        slots: list[bytes] = [b""] * (int(slot.max()) + 1)
        for i, node in zip(slot.tolist(), table.column("node").to_pylist(), strict=True):
            slots[i] = min(slots[i] or node, node)
        size, joined = table.column("size")[0].as_py(), b"".join(slots)
        top = bytes.fromhex(_levels(joined, size)[-1][0].decode())
        row = {"tree": [table.column("tree")[0].as_py()], "array": [table.column("rank")[0].as_py() // SLOTS], "size": [size], "slots": [joined], "node": [top]}
        return pa.table(row, schema=_ARRAYS)

    levels: list[DataFrame] = []
    largest = nodes.agg(F.max("size")).first()[0] or 1
    while True:
        levels.append(stored(nodes.groupBy("tree", F.shiftright("rank", LEVELS).alias("array")).applyInArrow(fill, ARRAYS), "arrays"))
        largest = -(-largest // SLOTS)
        if largest <= 1:
            return levels
        nodes = levels[-1].select("tree", F.col("array").alias("rank"), F.ceil(F.col("size") / SLOTS).alias("size"), "node")


_ARRAYS = pa.schema([("tree", pa.string()), ("array", pa.int64()), ("size", pa.int64()), ("slots", pa.binary()), ("node", pa.binary())])


def _node_paths(arrays: DataFrame) -> DataFrame:
    """PATHS of every slot of ``arrays``, which have the paths of their tops; array is the slot's rank."""

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                levels = _levels(row["slots"], row["size"])
                paths = [_path(levels, i) + row["path"] for i in range(len(levels[0]))]
                ranks = np.arange(len(paths)) + row["array"] * SLOTS
                yield pa.RecordBatch.from_arrays([pa.array([row["tree"]] * len(paths)), pa.array(ranks), pa.array(paths, pa.binary())], ["tree", "array", "path"])

    return arrays.mapInArrow(lead, PATHS)


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest arrays with the path of each one's top, from the paths of the trees' tops."""
    for arrays in reversed(levels[1:]):
        tops = stored(_node_paths(arrays.join(tops, ["tree", "array"])), "paths")
    return levels[0].join(tops, ["tree", "array"])


def verify(docs: DataFrame, copy: DataFrame, columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """Prove each row of ``copy`` against the tree over ``docs``.

    Returns for each row of ``copy``: doc_id; leaf, subroot and root as ``docs`` has them;
    proof_sha256, H of the siblings from the leaf to the root; folded_root, the root that the
    copy's own leaf and those siblings lead to; and verified, whether it is the root. Digests
    are lower-case hex. Both tables have ``columns``, doc_id and lang.

    A row whose doc_id ``docs`` does not have in that language is unverified and all else null.
    A tree has one leaf for a doc_id: of rows that repeat one, the leaf with the smallest
    digest, and only its equals are verified. Rows without doc_id count as repeats of one
    another. An empty table proves nothing.
    """
    leaves = _leaves(docs, columns)
    leaves = stored(leaves, "leaves")
    directory = stored(rank_directory(leaves), "directory")
    levels = _arrays(stored(_ranked(leaves, directory).select("tree", "rank", "size", F.col("leaf").alias("node")), "ranked"))

    # One row for each language from here to the root.
    subroots = levels[-1].select("tree", "node")
    ranked = subroots.withColumn("rank", F.row_number().over(Window.orderBy("tree")).cast("long") - 1)
    ranked = stored(ranked.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy())), "subroots")
    top = _arrays(ranked.select(F.lit("").alias("tree"), "rank", "size", "node"))
    end = top[-1].select("tree", "array", F.lit(b"").alias("path"))
    paths = _node_paths(_with_paths(top, end)).select(F.col("array").alias("rank"), "path")
    tops = ranked.join(paths, "rank").select("tree", F.lit(0).cast("long").alias("array"), "path")
    roots = ranked.select("tree", F.col("node").alias("subroot")).crossJoin(F.broadcast(top[-1].select(F.col("node").alias("root"))))
    listed = _with_paths(levels, tops).join(roots, "tree").drop("node")

    claims = _ranked(_leaves(copy, columns), directory).drop("size").withColumn("array", F.shiftright("rank", LEVELS))
    claims = stored(claims, "claims")

    def prove(rows: pa.Table, arrays: pa.Table) -> pa.Table:
        array = arrays.to_pylist()[0]
        levels = _levels(array["slots"], array["size"])
        found = []
        for doc_id, rank, own in zip(*(rows.column(c).to_pylist() for c in ("doc_id", "rank", "leaf")), strict=True):
            slot = rank % SLOTS
            path = _path(levels, slot) + array["path"]
            proof = _h(*(other for _, other in _siblings(path)))
            found.append((doc_id, levels[0][slot], proof, fold(own.hex().encode(), path)))
        columns = list(zip(*found, strict=True)) or [[]] * 4
        return pa.table(
            {
                "doc_id": pa.array(columns[0], pa.int64()),
                "leaf": pa.array([x.decode() for x in columns[1]], pa.string()),
                "subroot": pa.array([array["subroot"].hex()] * len(found), pa.string()),
                "root": pa.array([array["root"].hex()] * len(found), pa.string()),
                "proof_sha256": pa.array([x.decode() for x in columns[2]], pa.string()),
                "folded_root": pa.array([x.decode() for x in columns[3]], pa.string()),
            }
        )

    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    known = claims.filter("rank is not null").groupBy("tree", "array").cogroup(listed.groupBy("tree", "array"))
    proven = known.applyInArrow(_where_both(prove, schema), schema)
    unknown = claims.filter("rank is null").select("doc_id", *[F.lit(None).cast("string").alias(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")])
    return proven.unionByName(unknown).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def _where_both(prove, schema: str):
    """``prove`` for groups that have rows on both sides; arrays that no row asks for give none."""
    names = [c.split()[0] for c in schema.split(", ")]
    empty = pa.table({n: pa.array([], pa.int64() if n == "doc_id" else pa.string()) for n in names})
    return lambda rows, arrays: prove(rows, arrays) if rows.num_rows else empty
