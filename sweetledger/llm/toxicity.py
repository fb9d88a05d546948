"""Toxicity of whole texts by a bidirectional gated recurrent network, trained in numpy.

A word enters the network as an embedding of the word itself and one of its character n-grams,
so inflected and unseen forms of an insult are recognised. Two gated recurrent units read a
window of words forwards and backwards, attention pools their states, and a logistic unit
scores the window. Windows overlap and cover the whole text; the highest score counts.

Labels are known for texts, not windows. Training therefore alternates: the network picks the
window of each text that it finds most toxic, and learns the text's label from it. Embeddings
start from how much more often a word or n-gram occurs in toxic texts than in others.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sweetledger.llm.shared import release_memory, releasing
from sweetledger.llm.textarrays import (
    LOWER,
    Words,
    distinct,
    joined_by_space,
    mix,
    pieces,
    split_words,
    spread,
    text_bytes,
    word_hashes,
)

WINDOW, STRIDE = 40, 30
HIDDEN, WIDTH = 8, 4
ROWS = 1 << 17
TEXTS_AT_ONCE = 128
WORDS_AT_ONCE = 1 << 14
THRESHOLD = 0.7


@dataclass
class WordRows:
    """Distinct words as rows of the embedding tables, and every word of the texts among them."""

    word: np.ndarray  # row of each distinct word
    grams: np.ndarray  # rows of their n-grams, end to end
    many: np.ndarray  # n-grams of each distinct word
    which: np.ndarray  # distinct word of every word
    first: np.ndarray  # words before each text


def word_rows(texts: pa.Array) -> WordRows:
    raw, at = text_bytes(texts)
    words = split_words(LOWER[raw], at)
    hashes = word_hashes(words)
    order = np.argsort(hashes)
    fresh = np.ones(len(order), bool)
    fresh[1:] = hashes[order][1:] != hashes[order][:-1]
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(fresh) - 1
    one = order[fresh]
    row = (hashes[one] >> np.uint64(20)).astype(np.int64) % ROWS
    del hashes, order, fresh
    # N-grams take many times the words' own memory on the way, so few words are cut at once.
    parts = [gram_rows(words, one[a : a + WORDS_AT_ONCE]) for a in range(0, max(len(one), 1), WORDS_AT_ONCE)]
    grams, many = (np.concatenate(part) for part in zip(*parts, strict=True))
    return WordRows(row, grams, many, which, words.first)


def gram_rows(words: Words, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the n-grams of ``some`` of the words, end to end, and how many each word has."""
    kept = joined_by_space(Words(words.raw, words.start[some], words.end[some], np.array([0, len(some)])))
    data = np.concatenate([[32], kept.raw, [32, 32]]).astype(np.uint64)
    threes = data[:-2] | data[1:-1] << np.uint64(8) | data[2:] << np.uint64(16)
    fours = np.append(threes[:-1] | data[3:] << np.uint64(24), np.uint64(0))
    lengths = kept.end - kept.start
    spans = np.stack([lengths, np.maximum(lengths - 1, 0)], axis=1).ravel()
    values = np.stack([kept.start, kept.start], axis=1).ravel()
    of_four = np.repeat(np.arange(len(spans)) % 2 == 1, spans)
    places = spread(values, spans)
    grams = mix(np.where(of_four, fours[places], threes[places]) + np.uint64(1))
    return grams.astype(np.int64) % ROWS, spans.reshape(-1, 2).sum(axis=1)


def window_words(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, first word) of windows that overlap and cover every word of every text."""
    counts = np.diff(first)
    many = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(counts)), many)
    within = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
    # The last window ends with the text, so that it is as long as the others.
    return text, first[text] + np.minimum(within * STRIDE, np.maximum(counts[text] - WINDOW, 0))


def _squash(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _direction(inputs: np.ndarray, real: np.ndarray, u: np.ndarray, backward: bool, keep: list | None = None) -> np.ndarray:
    """States [step, window, hidden] of one gated recurrent unit; padding leaves a state as it is."""
    steps, many, h = len(inputs), inputs.shape[1], HIDDEN
    states, state = np.zeros((steps, many, h), np.float32), np.zeros((many, h), np.float32)
    for t in reversed(range(steps)) if backward else range(steps):
        inner = state @ u
        gates = _squash(inputs[t, :, : 2 * h] + inner[:, : 2 * h])
        update, reset = gates[:, :h] * real[t, :, None], gates[:, h:]
        new = np.tanh(inputs[t, :, 2 * h :] + reset * inner[:, 2 * h :])
        if keep is not None:
            keep.append((t, state, update, gates[:, :h], reset, new, inner[:, 2 * h :]))
        state = state + update * (new - state)
        states[t] = state
    return states


class ToxicityNetwork:
    """Weights by name; ``words`` and ``grams`` are the embedding tables."""

    def __init__(self, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.w = {name: rng.normal(scale=0.1, size=(ROWS, WIDTH)).astype(np.float32) for name in ("words", "grams")}
        for side in ("f", "b"):
            self.w[f"w{side}"] = rng.normal(scale=0.3, size=(2 * WIDTH, 3 * HIDDEN)).astype(np.float32)
            self.w[f"u{side}"] = rng.normal(scale=0.2, size=(HIDDEN, 3 * HIDDEN)).astype(np.float32)
            self.w[f"c{side}"] = np.zeros(3 * HIDDEN, np.float32)
        self.w["attend"] = rng.normal(scale=0.1, size=2 * HIDDEN).astype(np.float32)
        self.w["out"] = rng.normal(scale=0.3, size=2 * HIDDEN).astype(np.float32)
        self.w["bias"] = np.zeros(1, np.float32)
        self.squares = {name: np.full_like(x, 1e-4) for name, x in self.w.items()}

    def embedded(self, rows: WordRows) -> np.ndarray:
        """Inputs of the distinct words."""
        if not len(rows.word):
            return np.zeros((0, 2 * WIDTH), np.float32)
        starts = np.cumsum(rows.many) - rows.many
        grams = np.add.reduceat(self.w["grams"][rows.grams], starts) / np.sqrt(rows.many)[:, None]
        return np.concatenate([self.w["words"][rows.word], grams.astype(np.float32)], axis=1)

    def _windows(self, rows: WordRows, text: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """[step, window] distinct word, and 1.0 where there is one."""
        place = start + np.arange(WINDOW)[:, None]
        real = place < rows.first[text + 1]
        return rows.which[np.minimum(place, len(rows.which) - 1)], real.astype(np.float32)

    def window_scores(self, rows: WordRows, text: np.ndarray, start: np.ndarray, at_once: int = 2048) -> np.ndarray:
        x = self.embedded(rows)
        into = {side: x @ self.w[f"w{side}"] + self.w[f"c{side}"] for side in ("f", "b")}
        found = [np.zeros(0, np.float32)]
        for a in range(0, len(text), at_once):
            ids, real = self._windows(rows, text[a : a + at_once], start[a : a + at_once])
            states = np.concatenate([_direction(into[s][ids], real, self.w[f"u{s}"], s == "b") for s in ("f", "b")], axis=2)
            found.append(self._pooled(states, real)[0])
        return np.concatenate(found)

    def _pooled(self, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weight = states @ self.w["attend"] + (real - 1) * 1e9
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        return pooled @ self.w["out"] + self.w["bias"][0], weight, pooled

    def learn(self, rows: WordRows, x: np.ndarray, text: np.ndarray, start: np.ndarray, label: np.ndarray, rate: float) -> None:
        """One step down the gradient of the log loss over some windows; x are the embedded words."""
        ids, real = self._windows(rows, text, start)
        inputs, kept = x[ids], {"f": [], "b": []}
        states = np.concatenate(
            [_direction(inputs @ self.w[f"w{s}"] + self.w[f"c{s}"], real, self.w[f"u{s}"], s == "b", kept[s]) for s in ("f", "b")], axis=2
        )
        score, weight, pooled = self._pooled(states, real)
        error = (_squash(score) - label).astype(np.float32) / len(label)
        slope = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.w["out"]
        lean = weight * (np.einsum("tnh,nh->tn", states, to_pooled) - (pooled * to_pooled).sum(axis=1))
        slope["attend"] = np.einsum("tn,tnh->h", lean, states)
        to_states = weight[:, :, None] * to_pooled + lean[:, :, None] * self.w["attend"]
        to_inputs = np.zeros_like(inputs)
        for i, s in enumerate(("f", "b")):
            u, w = self.w[f"u{s}"], self.w[f"w{s}"]
            slope[f"u{s}"], slope[f"w{s}"], slope[f"c{s}"] = np.zeros_like(u), np.zeros_like(w), np.zeros(3 * HIDDEN, np.float32)
            back = np.zeros((len(text), HIDDEN), np.float32)
            for t, before, update, gate, reset, new, inner in reversed(kept[s]):
                back = back + to_states[t, :, i * HIDDEN : (i + 1) * HIDDEN]
                to_new = back * update * (1 - new**2)
                to_gate = back * (new - before) * real[t, :, None] * gate * (1 - gate)
                to_reset = to_new * inner * reset * (1 - reset)
                outer = np.concatenate([to_gate, to_reset, to_new], axis=1)
                within = np.concatenate([to_gate, to_reset, to_new * reset], axis=1)
                slope[f"u{s}"] += before.T @ within
                slope[f"w{s}"] += inputs[t].T @ outer
                slope[f"c{s}"] += outer.sum(axis=0)
                to_inputs[t] += outer @ w.T
                back = back * (1 - update) + within @ u.T
        for name, by in slope.items():
            self.squares[name] += by**2
            self.w[name] -= rate * by / np.sqrt(self.squares[name])
        self._learn_embeddings(rows, ids.ravel(), to_inputs.reshape(-1, 2 * WIDTH), rate)

    def _learn_embeddings(self, rows: WordRows, ids: np.ndarray, slope: np.ndarray, rate: float) -> None:
        found, first = np.unique(ids, return_inverse=True)
        by_word = np.stack([np.bincount(first, c, len(found)) for c in slope.T], axis=1)
        many = rows.many[found]
        starts = (np.cumsum(rows.many) - rows.many)[found]
        grams = rows.grams[spread(starts, many)]
        by_gram = np.repeat(by_word[:, WIDTH:] / np.sqrt(many)[:, None], many, axis=0)
        for name, at, by in (("words", rows.word[found], by_word[:, :WIDTH]), ("grams", grams, by_gram)):
            spot, where = np.unique(at, return_inverse=True)
            total = np.stack([np.bincount(where, c, len(spot)) for c in by.T], axis=1).astype(np.float32)
            self.squares[name][spot] += total**2
            self.w[name][spot] -= 0.2 * rate * total / np.sqrt(self.squares[name][spot])

    def start_from(self, rows: WordRows, label: np.ndarray) -> None:
        """Set the tables' first column to how far each row leans to toxic texts, in standard errors."""
        counts = {name: np.zeros((2, ROWS)) for name in ("words", "grams")}
        starts = np.cumsum(rows.many) - rows.many
        for a in range(0, len(label), TEXTS_AT_ONCE):
            first, some = rows.first[a : a + TEXTS_AT_ONCE + 1], label[a : a + TEXTS_AT_ONCE]
            text = np.repeat(np.arange(len(some)), np.diff(first))
            text, word = np.divmod(distinct(text * len(rows.word) + rows.which[first[0] : first[-1]])[0], max(len(rows.word), 1))
            grams = rows.grams[spread(starts[word], rows.many[word])]
            for name, at, of in (("words", rows.word[word], text), ("grams", grams, np.repeat(text, rows.many[word]))):
                of, at = np.divmod(distinct(of * ROWS + at)[0], ROWS)
                counts[name] += [np.bincount(at, weights[of], ROWS) for weights in (some, 1 - some)]
        for name, (toxic, clean) in counts.items():
            odds = np.log((toxic + 0.5) / (label.sum() + 1)) - np.log((clean + 0.5) / ((1 - label).sum() + 1))
            lean = odds / np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
            self.w[name][:, 0] = np.where(toxic + clean > 0, np.clip(lean, -4, 8) / 2, 0)

    def text_scores(self, rows: WordRows) -> np.ndarray:
        """Probability that each text is toxic; texts without words get that of no evidence."""
        text, start = window_words(rows.first)
        best = np.full(len(rows.first) - 1, -1e9)
        if len(text):
            np.maximum.at(best, text, self.window_scores(rows, text, start))
        return np.where(best > -1e9, _squash(best), 0.0)


def fit(texts: pa.Array, label: np.ndarray, rounds: int = 6, batch: int = 128, seed: int = 4) -> ToxicityNetwork:
    """Train on texts with labels 0 or 1."""
    rng, rows, net = np.random.default_rng(seed), word_rows(texts), ToxicityNetwork()
    label = label.astype(float)
    text, start = window_words(rows.first)
    if not len(text) or not 0 < label.sum() < len(label):
        net.w["bias"][0] = 4.0 if label.sum() and label.all() else -4.0
        net.w["out"][:] = 0
        return net
    net.start_from(rows, label)
    lean = np.concatenate([[0], np.cumsum(np.maximum(net.embedded(rows)[:, [0, WIDTH]].sum(axis=1)[rows.which] - 1, 0))])
    scores = lean[np.minimum(start + WINDOW, rows.first[text + 1])] - lean[start]
    for turn in range(rounds):
        if turn:
            scores = net.window_scores(rows, text, start)
        order = np.lexsort((scores, text))
        top = order[np.append(text[order][1:] != text[order][:-1], True)]
        clean = np.flatnonzero(label[text] == 0)
        chosen = np.concatenate([top, rng.choice(clean, min(len(top) // 2, len(clean)), replace=False)])
        for _ in range(max(1, 1500 // len(chosen))):  # few texts are seen more often
            rng.shuffle(chosen)
            x = net.embedded(rows)  # its changes within a pass are small
            for a in range(0, len(chosen), batch):
                some = chosen[a : a + batch]
                net.learn(rows, x, text[some], start[some], label[text[some]], 0.1)
    return net


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: one in three, by its id's CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def trained(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> ToxicityNetwork:
    """Train on at most ``sample`` toxic and ``sample`` other texts of ``docs`` (doc_id, text).

    ``labels`` has doc_id and toxic (0, 1 or null). Labels held out for testing are not used.
    The sample is gathered in one task, which trains the network and returns its weights.
    """
    known = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = known.filter("toxic = 1").orderBy(order).limit(sample).unionByName(known.filter("toxic = 0").orderBy(order).limit(sample))
    text = F.col("text").cast("string").alias("text")
    rows = docs.select("doc_id", text).join(F.broadcast(chosen), "doc_id").select(order.alias("order"), "doc_id", "text", "toxic")

    def train(sampled: pa.Table) -> pa.Table:
        sampled = sampled.sort_by([(name, "ascending") for name in ("order", "doc_id", "text")]).combine_chunks()
        texts = sampled.column("text").combine_chunks()
        network = fit(texts, sampled.column("toxic").to_numpy())
        network.squares = {}  # scoring needs the weights alone
        pickled = pickle.dumps(network)
        release_memory()
        return pa.table({"network": pa.array([pickled], pa.binary())})

    found = rows.groupBy(F.lit(1).alias("sample")).applyInArrow(train, "network binary").first()
    return pickle.loads(found.network) if found else fit(pa.array([], pa.string()), np.zeros(0))


def score(docs: DataFrame, network: ToxicityNetwork) -> DataFrame:
    """Add ``score``, 0 to 1, to the rows of ``docs`` (text, ...): the most toxic window's.

    Null and empty texts, and those of white space alone, score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)  # of fixed size: tables and weights

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 1 << 20):
                found = shared.value.text_scores(word_rows(part.column("text"))).astype(float)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found)], [*part.schema.names, "score"])

    plain = docs.drop("score").withColumn("text", F.col("text").cast("string"))
    return plain.mapInArrow(releasing(scored), T.StructType([*plain.schema.fields, T.StructField("score", T.DoubleType())]))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, after training on ``labels``."""
    return score(docs, trained(docs, labels)).filter(F.col("score") < THRESHOLD).select(*docs.columns)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out of training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    network = trained(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score(docs, network).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)
