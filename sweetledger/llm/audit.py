"""What a chain of quality filters removes, whatever the order in which they are applied.

Five filters judge whole texts. Four of them need counts of words, distinct words, capitals,
characters and symbols: one pass over the UTF-8 bytes finds them all. A table gives every pair
of neighbouring bytes' classes its signals (a word begins, a word ends, a capital, ...), which
is a finite-state transducer whose state is the class of the byte before. The words' spans go
into a hash table that compares bytes, so that distinct words are counted exactly. The fifth
filter drops copies of earlier texts.

How often each combination of filters fails, a few rows for each part of the corpus, then tells
for all orders of the filters what every step removes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweetledger.llm.shared import stored
from sweetledger.llm.spans import Spans
from sweetledger.llm.textarrays import SPACE, pieces, text_bytes

#: Few words, repeated words, capitals, symbols, copies.
FILTERS = "ABCDE"
SYMBOLS = b"#$%&*|"

# Classes of bytes, and the signals that a byte gives after a byte of each class.
_BLANK, _LETTER, _CAPITAL, _SYMBOL, _INNER = range(5)  # _INNER: any but the first byte of a character
_BEGINS, _ENDS, _IS_CAPITAL, _IS_SYMBOL, _IS_CHARACTER = (1 << i for i in range(5))
CLASSES = np.full(256, _LETTER, np.uint8)
CLASSES[SPACE] = _BLANK
CLASSES[ord("A") : ord("Z") + 1] = _CAPITAL
CLASSES[list(SYMBOLS)] = _SYMBOL
CLASSES[0x80:0xC0] = _INNER
_OWN = {_BLANK: _IS_CHARACTER, _LETTER: _IS_CHARACTER, _CAPITAL: _IS_CHARACTER | _IS_CAPITAL, _SYMBOL: _IS_CHARACTER | _IS_SYMBOL, _INNER: 0}
SIGNALS = np.array(
    [
        [own | (_BEGINS if was == _BLANK and now != _BLANK else 0) | (_ENDS if was != _BLANK and now == _BLANK else 0) for now, own in _OWN.items()]
        for was in range(5)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class Limits:
    """A text fails with fewer than ``words`` words, with distinct words below ``distinct``
    percent of them, or with capitals A-Z above ``capitals`` percent of its characters."""

    words: int = 200
    distinct: int = 50
    capitals: int = 2


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """words, distinct, capitals, symbols and characters of each text; nulls count as empty."""
    raw, at = text_bytes(texts)
    now = CLASSES[raw]
    was = np.concatenate([[_BLANK], now[:-1]]).astype(np.uint8)
    was[at[:-1][at[:-1] < len(raw)]] = _BLANK  # a text starts outside any word
    signal = SIGNALS[was, now]

    def found(kind: int) -> np.ndarray:
        return np.flatnonzero(signal & kind)

    def per_text(places: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(places, at))

    begins = found(_BEGINS)
    words = per_text(begins)
    # A word ends at the next blank, or else with its text.
    blanks, owner = np.append(found(_ENDS), len(raw)), np.repeat(np.arange(len(texts)), words)
    ends = np.minimum(blanks[np.searchsorted(blanks, begins, side="right")], at[1:][owner]) if len(begins) else begins
    distinct = np.bincount(owner[Spans(raw, begins, ends).first_of_owner(owner)], minlength=len(texts))
    inner = np.flatnonzero(now == _INNER)
    return {
        "words": words,
        "distinct": distinct,
        "capitals": per_text(found(_IS_CAPITAL)),
        "symbols": per_text(found(_IS_SYMBOL)),
        "characters": np.diff(at) - per_text(inner),
    }


def failed_filters(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """(doc_id, part, fails, digest) for each row of ``docs`` (doc_id, source, text).

    ``fails`` has a bit for each of the first four filters that the text fails, and ``digest``
    is the text's SHA-256. Nulls count as empty in text and source.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                n = text_counts(part.column("text"))
                failures = (
                    n["words"] < limits.words,
                    100 * n["distinct"] < limits.distinct * n["words"],
                    100 * n["capitals"] > limits.capitals * n["characters"],
                    n["symbols"] > 0,
                )
                fails = sum(f.astype(np.int32) << i for i, f in enumerate(failures))
                digests = [sha256((t.as_buffer() if t.is_valid else None) or b"").digest() for t in part.column("text")]
                columns = [part.column("doc_id"), part.column("part"), pa.array(fails), pa.array(digests, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "fails", "digest"])

    part = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part")
    texts = docs.select(F.col("doc_id").cast("long"), part, F.col("text").cast("string"))
    return texts.mapInArrow(judge, "doc_id long, part string, fails int, digest binary")


def audit(docs: DataFrame, labels: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row for each part (value of ``source``), order of the filters and step of it.

    kept and removed by the step; redundant: fail its filter, but were removed before;
    unique_fails: fail its filter alone; good_lost and toxic_lost: removed by the step, though
    ``labels`` (doc_id, quality, toxic) calls them good, or toxic; shapley: removed by the
    step's filter, summed over all orders. Steps that remove nothing have rows too.

    Null texts are empty and null sources are the part ''. Copies of a text fail but for the
    row with the smallest doc_id, null being the smallest; of rows that repeat both doc_id and
    text one stays. Labels that repeat a doc_id count as one that has all their marks. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic")
    )
    judged = stored(failed_filters(docs, limits), "judged").join(known, "doc_id", "left").na.fill(False, ["good", "toxic"])
    kinds = ["part", "fails", "good", "toxic"]
    judged = stored(judged, "labelled")
    every = judged.groupBy(*kinds).agg(F.count(F.lit(1)).alias("n"))
    # The first row of each text passes the last filter, all others fail it. Only first rows are looked for.
    first = judged.groupBy("digest").agg(F.min(F.struct("doc_id", *kinds)).alias("first")).groupBy(*[F.col(f"first.{k}") for k in kinds])
    first = stored(first.agg(F.count(F.lit(1)).alias("n")), "first")
    copy = F.col("fails").bitwiseOR(F.lit(1 << FILTERS.index("E")))
    counts = every.withColumn("fails", copy).unionByName(first).unionByName(first.withColumns({"fails": copy, "n": -F.col("n")}))
    counts = counts.groupBy("part", "fails").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"), F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic")
    )

    orders = list(permutations(range(len(FILTERS))))
    steps = [
        ("".join(FILTERS[i] for i in order), step + 1, 1 << order[step], sum(1 << i for i in order[:step])) for order in orders for step in range(len(FILTERS))
    ]
    # What a step does depends only on its filter and on the set of those before it.
    every_set = F.explode(F.sequence(F.lit(0), F.lit((1 << len(FILTERS)) - 1)))
    situations = counts.withColumn("own", F.explode(F.array(*[F.lit(1 << i) for i in range(len(FILTERS))]))).withColumn("before", every_set)
    situations = situations.filter(F.col("own").bitwiseAND(F.col("before")) == 0)
    own, earlier = F.col("fails").bitwiseAND(F.col("own")) != 0, F.col("fails").bitwiseAND(F.col("before")) != 0

    def total(condition, column: str = "n"):
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0)).cast("long")

    # Of the filters that a text fails, each is the first to remove it in as many orders.
    in_orders = F.when(own, F.col("n") * len(orders) / F.bit_count("fails"))
    figures = situations.groupBy("part", "own", "before").agg(
        total(~own & ~earlier).alias("kept"),
        total(own & ~earlier).alias("removed"),
        total(own & earlier).alias("redundant"),
        total(F.col("fails") == F.col("own")).alias("unique_fails"),
        total(own & ~earlier, "good").alias("good_lost"),
        total(own & ~earlier, "toxic").alias("toxic_lost"),
        F.coalesce(F.sum(in_orders), F.lit(0.0)).cast("long").alias("shapley"),
    )
    steps = spark.createDataFrame(steps, "filter_order string, step int, own int, before int")
    return figures.join(F.broadcast(steps), ["own", "before"]).select("part", "filter_order", "step", *figures.columns[3:])


def document_filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Every order of the five filters over all documents, for each source."""
    return audit(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
