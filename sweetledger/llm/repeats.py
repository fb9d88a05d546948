"""Removing long passages that occur more than once, found by fixed-block anchors.

Each text is cut into blocks of a fixed number of words. Blocks are about half as long as the
shortest passage sought, so any repeated passage covers a whole block of its own text.

1. The blocks are the anchors; every rolling window of a block's length, in all texts, is a
   probe. A block that any other window equals is a hit.
2. Each hit is extended: of the passages of full length around it, those that start elsewhere
   too are kept. Overlapping ones add up to the maximal repeat.
3. All words of these passages are removed.

Hashes travel in blobs, one for each slice of texts and range of hashes. A slice sends each
hash once, so a passage that half of all documents share is no larger a group than another,
and only anchors, one in ``block`` words, carry their place. Texts without a hit are never
shuffled. A slice never sends to more than ``FAN`` ranges: where a large table needs more, the
blobs of several slices are brought together and split further, step by step, so that the
number of blobs grows with the text and not with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweetledger.llm.shared import likely_members, release_memory, releasing, stored, with_likely
from sweetledger.llm.textarrays import (
    Words,
    distinct,
    joined_by_space,
    pieces,
    split_words,
    spread,
    text_bytes,
    window_hashes,
    window_starts,
    word_hashes,
)

#: Bytes of text, and full passages around hits, whose hashes are compared in one group of rows.
TEXT_PER_RANGE, PASSAGES_PER_RANGE = 48 << 20, 2 << 20
#: Binary digits of the number of neighbouring texts whose hits travel together.
TEXTS_PER_ANSWER = 12
#: Ranges of hashes to which a slice of texts sends at most, and groups that split each range's worth of hashes further.
FAN, GROUPS_PER_RANGE = 256, 4
#: Words of more bytes are hashed one by one: the polynomial hash of long words is weak.
PLAIN_WORD = 32
SENT = "part long, slice long, probes binary, asked binary, rows binary, places binary, known boolean"


@dataclass(frozen=True)
class Ranges:
    """Equal ranges of 64-bit hashes: ``fan`` at first, each cut into ``fan`` again in every further step."""

    fan: int
    steps: int

    @classmethod
    def at_least(cls, parts: int) -> Ranges:
        steps = 1
        while FAN**steps < parts:
            steps += 1
        fan = 1
        while fan**steps < parts:
            fan += 1
        return cls(fan, steps)

    def kind(self, step: int, width: type) -> type:
        """The type in which hashes travel after ``step``: whole until the last, then cut to ``width``."""
        return width if step == self.steps else np.uint64

    def split(self, step: int, part: int, number: int, probes: np.ndarray, asked: tuple[np.ndarray, ...], width: type) -> list[tuple]:
        """One row for each range of ``step`` within range ``part`` of the step before.

        ``probes`` and the hashes in ``asked`` (hashes, rows, places) are in ascending order.
        """
        whole, first, kind = self.fan**step, part * self.fan, self.kind(step, width)
        bounds = np.array([(i << 64) // whole for i in range(first + 1, first + self.fan)], np.uint64)
        cut = [0, *np.searchsorted(probes, bounds).tolist(), len(probes)]
        ask = [0, *np.searchsorted(asked[0], bounds).tolist(), len(asked[0])]
        rows = []
        for i in range(self.fan):
            a, b, c, d = cut[i], cut[i + 1], ask[i], ask[i + 1]
            if a < b:
                about = (asked[0][c:d].astype(kind), asked[1][c:d], asked[2][c:d])
                rows.append((first + i, number, probes[a:b].astype(kind).tobytes(), *(x.tobytes() for x in about), False))
        return rows


def _rows_sent(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary(), pa.bool_()]
    names = ["part", "slice", "probes", "asked", "rows", "places", "known"]
    return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names)


def _sent(hashes: np.ndarray, asked: np.ndarray, rows: np.ndarray, places: np.ndarray, number: int, ranges: Ranges, width: type) -> Iterator[pa.RecordBatch]:
    """One slice's windows by range of hashes: ``hashes`` of all, and the numbers ``asked`` about.

    ``rows`` and ``places`` say where the asked ones are. Those that this slice itself repeats
    are known at once. ``width`` is the type to which a hash is cut within its range.
    """
    found, times = distinct(hashes)
    about = hashes[asked]
    known = times[np.searchsorted(found, about)] > 1
    order = np.argsort(about[~known])
    sent = ranges.split(1, 0, number, found, (about[~known][order], rows[~known][order], places[~known][order]), width)
    if known.any():
        sent.append((int(rows[known][0]) % ranges.fan, number, b"", b"", rows[known].tobytes(), places[known].tobytes(), True))
    return _rows_sent(sent).to_batches()


def _joined(group: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(group.column(column).to_pylist()), kind)


def _split_further(sent: DataFrame, ranges: Ranges, width: type) -> DataFrame:
    """Cut the ranges of the first step as often as ``ranges`` says, some slices' blobs at a time."""

    def splitting(step: int) -> Callable[[tuple, pa.Table], pa.Table]:
        def split(key: tuple, group: pa.Table) -> pa.Table:
            part, number = key[0].as_py(), key[1].as_py()
            known = group.filter(group.column("known"))
            group = group.filter(pc.invert(group.column("known")))
            probes = np.sort(_joined(group, "probes", np.uint64))
            # Whether a hash occurs once or more often is all that counts.
            probes = probes[np.concatenate([np.ones(min(2, len(probes)), bool), probes[2:] != probes[:-2]])]
            asked = [_joined(group, "asked", np.uint64), _joined(group, "rows", np.int64), _joined(group, "places", np.int32)]
            order = np.argsort(asked[0])
            rows = ranges.split(step, part, number, probes, tuple(x[order] for x in asked), width)
            for i, (a, b) in enumerate(zip(known.column("rows").to_pylist(), known.column("places").to_pylist(), strict=True)):
                rows.append((part * ranges.fan + i % ranges.fan, number, b"", b"", a, b, True))
            return _rows_sent(rows)

        return split

    for step in range(2, ranges.steps + 1):
        groups = GROUPS_PER_RANGE * ranges.fan ** (ranges.steps - step + 1)
        together = sent.withColumn("slice", F.pmod(F.xxhash64("slice", F.lit(step)), F.lit(groups)))
        sent = together.groupBy("part", "slice").applyInArrow(splitting(step), SENT)
    return sent


def _repeated(sent: DataFrame, ranges: Ranges, width: type) -> DataFrame:
    """(row, places): the windows asked about that occur more than once anywhere.

    Each range of hashes answers with one blob for some thousand neighbouring texts, in which a
    second step brings each text's places together.
    """

    def answer(group: pa.Table) -> pa.Table:
        probes = np.sort(_joined(group, "probes", width))
        twice = probes[1:][probes[1:] == probes[:-1]]
        asked = _joined(group, "asked", width)
        at = np.minimum(np.searchsorted(twice, asked), max(len(twice) - 1, 0))
        hit = twice[at] == asked if len(twice) else np.zeros(len(asked), bool)
        known = group.column("known").to_numpy()
        rows, places = group.column("rows").to_pylist(), group.column("places").to_pylist()
        sizes = [len(p) // 4 for p in places]
        taken = np.repeat(known, sizes)
        taken[~taken] = hit
        rows, places = np.frombuffer(b"".join(rows), np.int64)[taken], np.frombuffer(b"".join(places), np.int32)[taken]
        order = np.argsort(rows, kind="stable")
        rows, places = rows[order], places[order]
        found, counts = distinct(rows >> TEXTS_PER_ANSWER)
        at = np.concatenate([[0], np.cumsum(counts)]).tolist()
        blobs = [[x[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)] for x in (rows, places)]
        release_memory()
        return pa.table({"texts": found, "rows": pa.array(blobs[0], pa.binary()), "places": pa.array(blobs[1], pa.binary())})

    def gather(group: pa.Table) -> pa.Table:
        rows, places = _joined(group, "rows", np.int64), _joined(group, "places", np.int32)
        owners, counts = distinct(rows)
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pa.table({"row": owners, "places": pa.ListArray.from_arrays(offsets, places[np.argsort(rows, kind="stable")])})

    answers = _split_further(sent, ranges, width).groupBy("part").applyInArrow(answer, "texts long, rows binary, places binary")
    return answers.groupBy("texts").applyInArrow(gather, "row long, places array<int>")


def _words_of(part: pa.RecordBatch) -> Words:
    return split_words(*text_bytes(part.column("text")))


def _hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, sound for words of any length."""
    found = word_hashes(words)
    long = np.flatnonzero(words.end - words.start > PLAIN_WORD)
    spans = zip(words.start[long].tolist(), words.end[long].tolist(), strict=True)
    found[long] = np.fromiter((xxhash.xxh3_64_intdigest(words.raw[a:b]) for a, b in spans), np.uint64, len(long))
    return found


def _block_hits(docs: DataFrame, block: int, ranges: Ranges) -> DataFrame:
    """(row, places): the blocks of each text, by number, that another window equals."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                words = _words_of(part)
                starts = window_starts(words, block)
                owner = np.repeat(np.arange(part.num_rows), np.maximum(words.counts - block + 1, 0))
                within = starts - words.first[owner]
                asked = np.flatnonzero(within % block == 0)
                hashes = window_hashes(_hashes(words), starts, block)
                rows = part.column("row").to_numpy()[owner[asked]]
                places = (within[asked] // block).astype(np.int32)
                yield from _sent(hashes, asked, rows, places, part.column("row")[0].as_py(), ranges, np.uint32)

    return _repeated(docs.select("row", "text").mapInArrow(releasing(probe), SENT), ranges, np.uint32)


def _extended(hit: DataFrame, block: int, length: int, ranges: Ranges) -> DataFrame:
    """(row, places): the words at which a repeated passage of ``length`` words starts.

    ``hit`` has row, text and places, the numbers of the text's blocks that were hit.
    """

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                words, blocks = _words_of(part), part.column("places")
                owner = np.repeat(np.arange(part.num_rows), blocks.value_lengths().to_numpy())
                last = blocks.flatten().to_numpy().astype(np.int64) * block
                first = np.maximum(last + block - length, 0)
                last = np.minimum(last, words.counts[owner] - length)
                sizes = np.maximum(last - first + 1, 0)
                owner, within = np.repeat(owner, sizes), spread(first, sizes)
                spot = distinct((words.first[owner] + within).astype(np.int64))[0]
                owner = np.searchsorted(words.first, spot, side="right") - 1
                hashes = window_hashes(_hashes(words), spot, length)
                rows, within = part.column("row").to_numpy()[owner], (spot - words.first[owner]).astype(np.int32)
                yield from _sent(hashes, np.arange(len(spot)), rows, within, part.column("row")[0].as_py(), ranges, np.uint64)

    return _repeated(hit.select("row", "text", "places").mapInArrow(releasing(extend), SENT), ranges, np.uint64)


def _kept(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(doc_id, n_words, n_removed, text): texts less their repeated passages, which start at the words in ``places``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                words, starts = _words_of(part), part.column("places")
                owner = np.repeat(np.arange(part.num_rows), starts.value_lengths().fill_null(0).to_numpy())
                spot = words.first[owner] + starts.flatten().to_numpy()
                change = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(change, spot, 1)
                np.add.at(change, spot + length, -1)
                stays = np.cumsum(change)[:-1] == 0
                first = np.concatenate([[0], np.cumsum(stays)])[words.first]
                left = joined_by_space(Words(words.raw, words.start[stays], words.end[stays], first))
                raw, begin, end = left.raw.tobytes(), np.append(left.start, 0), np.append(left.end, 0)
                texts = [raw[begin[a] : end[b - 1]] if a < b else b"" for a, b in zip(first[:-1], first[1:], strict=True)]
                removed = words.counts - np.diff(first)
                columns = [part.column("doc_id"), pa.array(words.counts), pa.array(removed), pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    return keep


def without_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for each row of ``docs`` (doc_id, text, ...).

    Words are runs of characters other than ASCII white space, compared as they are. Each word
    is removed that lies in a passage of ``length`` words whose like starts anywhere else, in
    the same text or another; the words left are joined by one space. All copies of a passage
    go. Null, empty and short texts lose nothing. Repeated rows are texts of their own and so
    repeat each other. Other columns are ignored.
    """
    block = (length + 1) // 2
    # Stored with their numbers: a later scan may be split, and so numbered, in another way.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = stored(numbered, "numbered")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    hits = stored(_block_hits(rows, block, Ranges.at_least(1 + size // TEXT_PER_RANGE)), "hits")
    windows = (hits.agg(F.sum(F.size("places"))).first()[0] or 0) * (length - block + 1)
    hit = likely_members(rows, "row", hits).join(hits, "row")
    starts = stored(_extended(hit, block, length, Ranges.at_least(1 + windows // PASSAGES_PER_RANGE)), "passages")

    marked = with_likely(rows, "row", starts)
    whole = marked.filter("not _likely").withColumn("places", F.array().cast("array<int>"))
    cut = marked.filter("_likely").join(starts, "row", "left")
    result = "doc_id long, n_words long, n_removed long, text string"
    left = [x.select("doc_id", "text", "places").mapInArrow(releasing(_kept(length)), result) for x in (whole, cut)]
    return left[0].unionByName(left[1])


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's words, how many lie in repeated passages of 35, and a digest of the rest."""
    found = without_repeats(spark.read.parquet(f"{tables}/documents.parquet"), length=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
