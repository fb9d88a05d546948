"""Near-duplicate vectors by spherical-cap filters with structured random product codes.

A filter is a random direction with a cap around it; two vectors at a small angle are likely to
lie in the same caps. A direction joins one code vector from each of a few parts of the
dimensions, so a million directions need only a few hundred code vectors, and those whose
inner product with a vector exceeds the cap's edge are listed part by part, dropping a prefix
as soon as the best possible rest cannot reach the edge. Vectors meet on shared filters, and
their cosine is then computed in double precision.

Equal vectors are joined first and counted. A filter shared by very many vectors is cut into
blocks that meet two by two in separate tasks. A pair that shares several filters counts at the
first one only, so tasks return sums and a few links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sweetledger.llm.components import components
from sweetledger.llm.groups import whole_groups
from sweetledger.llm.shared import stored
from sweetledger.llm.textarrays import spread

PARTS = 3
#: Mean number of caps that hold a vector; two vectors with cosine 0.95 share about half of them.
CAPS_PER_VECTOR = 12
LEAST_CAPS = 12
#: Caps for each row of the table.
CAPS_PER_ROW = 64
BLOCK = 2048


def code_book(dimensions: int, parts: int = PARTS, codes: int = 128, seed: int = 5) -> list[np.ndarray]:
    """For each part of the dimensions, random unit vectors that are zero elsewhere."""
    rng, edges = np.random.default_rng(seed), np.linspace(0, dimensions, parts + 1).astype(int)
    book = []
    for a, b in zip(edges, edges[1:], strict=False):
        part = np.zeros((codes, dimensions))
        part[:, a:b] = rng.normal(size=(codes, b - a))
        book.append(part / np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-12))
    return book


def cap_edge(book: list[np.ndarray], caps: float = CAPS_PER_VECTOR, seed: int = 6) -> float:
    """The inner product that ``caps`` of all directions exceed for a random vector on average.

    Counts over all directions come from folding the parts' histograms, not from listing them.
    """
    vectors = np.random.default_rng(seed).normal(size=(64, book[0].shape[1]))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    bins, total = 1024, 0.0
    for vector in vectors:
        sums = np.ones(1)
        for part in book:
            sums = np.convolve(sums, np.histogram(part @ vector, bins=bins, range=(-1, 1))[0])
        total = total + sums
    above = np.cumsum(total[::-1])[::-1] / len(vectors)
    return float((np.argmax(above <= caps) + len(book) / 2) * 2 / bins - len(book))


def caps_of(unit: np.ndarray, book: list[np.ndarray], edge: float, least: int = LEAST_CAPS) -> tuple[np.ndarray, np.ndarray]:
    """(row, cap) for every cap that holds a row of ``unit``, by row and cap.

    For a row that fewer than ``least`` caps hold, the edge is lowered until they do.
    """
    found, todo, edges = [], np.arange(len(unit)), np.full(len(unit), edge)
    while len(todo):
        products = [unit[todo] @ part.T for part in book]
        best = [p.max(axis=1) for p in products]
        row, cap, total = np.arange(len(todo)), np.zeros(len(todo), np.int64), np.zeros(len(todo))
        for i, part in enumerate(products):
            codes = part.shape[1]
            open_ = edges[todo] - sum(best[i + 1 :], np.zeros(len(todo)))
            # All rows' products in one ascending array, each row's from its largest down.
            order = np.argsort(-part, axis=1)
            ranked = (4.0 * np.arange(len(todo))[:, None] - np.take_along_axis(part, order, axis=1)).ravel()
            least_product = np.clip(open_[row] - total, -1.5, 1.5)
            many = np.searchsorted(ranked, 4.0 * row - least_product) - row * codes
            place = spread(row * codes, many)
            row, cap, total = (np.repeat(x, many) for x in (row, cap, total))
            cap, total = cap * codes + order.ravel()[place], total + part.ravel()[row * codes + order.ravel()[place]]
        enough = np.bincount(row, minlength=len(todo)) >= min(least, np.prod([len(p) for p in book]))
        found.append((todo[row[enough[row]]], cap[enough[row]]))
        todo = todo[~enough]
        edges[todo] -= 0.03 * abs(edge)
    row, cap = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((cap, row))
    return row[order], cap[order]


def unit_rows(flat: np.ndarray, dimensions: int) -> np.ndarray:
    """Vectors in double precision, brought to length 1."""
    rows = flat.reshape(-1, dimensions).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)  # squares of extreme values would overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def comparable(vector: str, dimensions: int) -> Column:
    """Whether a vector has the right length, finite components only, and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def count_links(group: pa.RecordBatch, dimensions: int, cosine: float) -> tuple[np.ndarray, ...]:
    """(node, links, root) over whole groups of vectors that share a cap.

    links adds up the copies of the vectors found near, each at the first cap that it shares;
    root is the first vector of the group that the node is connected with.
    """
    key, node, copies, own, cap = (group.column(c).to_numpy() for c in ("key", "node", "copies", "own", "cap"))
    across = group.column("across").to_numpy(zero_copy_only=False)
    unit = unit_rows(group.column("vector").flatten().to_numpy(), dimensions)
    caps, lengths = group.column("caps").flatten().to_numpy(), group.column("caps").value_lengths().to_numpy()
    first, above = np.cumsum(lengths) - lengths, int(caps.max(initial=0)) + 1
    held = np.repeat(np.arange(len(key)), lengths) * above + caps  # ascending, as each row's caps are
    earlier = np.searchsorted(held, np.arange(len(key)) * above + cap) - first

    def met_before(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether two rows share a cap before the one at which they meet here."""
        pair = np.repeat(np.arange(len(a)), earlier[a])
        sought = b[pair] * above + caps[spread(first[a], earlier[a])]
        at = np.minimum(np.searchsorted(held, sought), len(held) - 1)
        return np.bincount(pair[held[at] == sought], minlength=len(a)) > 0

    links, parent = np.zeros(len(key), np.int64), np.arange(len(key))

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
        for some in range(0, len(left), 4096):
            a = left[some : some + 4096]
            a = a[~across[a] | (own[a] != own[a + step])]
            a = a[np.einsum("ij,ij->i", unit[a], unit[a + step]) >= cosine]
            a = a[~met_before(a, a + step)]
            np.add.at(links, a, copies[a + step])
            np.add.at(links, a + step, copies[a])
            for i in a.tolist():
                x, y = root(i), root(i + step)
                parent[max(x, y)] = min(x, y)
    linked = np.flatnonzero(links)
    return node[linked], links[linked], node[[root(i) for i in linked.tolist()]] if len(linked) else node[linked]


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding).

    Vectors link at ``cosine`` or more; none is linked below it. component_id is the smallest
    vec_id reachable, itself included, and that vector is kept. Vectors that are null or zero,
    hold null or non-finite components, or are shorter than the longest, link with nothing.
    Repeated rows count as vectors of their own. Other columns are ignored.
    """
    all_rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    dimensions, rows = all_rows.agg(F.max(F.size("vector")), F.count(F.lit(1))).first()
    if not rows or dimensions < 1:
        return all_rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    # As many caps as keep the number of strangers met at one cap the same for any table.
    codes = max(16, round((CAPS_PER_ROW * rows) ** (1 / PARTS)))
    distinct = (
        all_rows.filter(comparable("vector", dimensions)).groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    )

    def capped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = code_book(dimensions, codes=codes)
        edge = cap_edge(book)
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                row, cap = caps_of(unit_rows(part.column("vector").flatten().to_numpy(), dimensions), book, edge)
                caps = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32), cap)
                yield pa.RecordBatch.from_arrays([*part.columns, caps], [*part.schema.names, "caps"])

    held = stored(distinct.mapInArrow(capped, "vector array<double>, node long, copies long, caps array<long>"), "caps")
    at = held.select("node", F.explode("caps").alias("cap"))
    shared = at.groupBy("cap").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    met = (
        at.join(shared, "cap")
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "cap", "own", (F.col("own") != F.col("other")).alias("across"), F.xxhash64("cap", F.least("own", "other"), F.greatest("own", "other")).alias("key"))
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "key"):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in count_links(group, dimensions, cosine)], ["node", "links", "root"])

    together = held.join(met, "node").repartition("key").sortWithinPartitions("key")
    found = stored(together.mapInArrow(linked, "node long, links long, root long"), "links")
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = held.select("vector", "node", "copies").join(totals, "node", "left").join(groups, "node", "left")
    result = all_rows.join(placed, "vector", "left")
    component = F.coalesce("component", "node", "vec_id")
    return result.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Links and group of every embedding at cosine 0.95."""
    return near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), cosine=0.95)
