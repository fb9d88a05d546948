"""Personal data in texts, by fixed patterns and a semi-Markov conditional random field.

E-mail addresses, IP addresses, card and phone numbers that fit their pattern exactly always
count. A semi-Markov field then reads the words around what is left of digits and @ signs. It
scores whole spans of up to a few words, by features such as the number of digits, and picks
the boundaries and kinds that together score best, so it finds spans that the patterns miss,
such as a phone number without its country code. It is trained on the patterns' own finds in a
bounded sample of texts, without the features that merely restate a pattern. All of it takes
time in proportion to a text's length.
"""

from __future__ import annotations

import pickle
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# What follows the first run of an address is optional here, and required of a find: a run that
# leads nowhere is then passed over as a whole, not tried again from each of its characters.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]++((\.[0-9]+)(\.[0-9]+)(\.[0-9]+))?"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
MOST_WORDS = 4  # of a span
MARGIN = 2.0  # by which a span that no pattern backs has to beat the text around it
_WORD = re.compile(r"[^\s.,;:!?\"'<>]+(?:[.,:;'!?][^\s.,;:!?\"'<>]+)*")
_SIGN = re.compile(r"[0-9@]")
_DIGIT = re.compile(r"[0-9]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _holds(kind: str, text: str) -> bool:
    """What a match has to fulfil beside its pattern."""
    digits = "".join(_DIGIT.findall(text))
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in text.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all that fits a pattern, by start and kind; ends are exclusive."""
    found = []
    if _SIGN.search(text):
        for rank, (kind, pattern) in enumerate(PATTERNS.items()):
            if kind != "email" or "@" in text:
                found += [(m.start(), rank, m.end()) for m in pattern.finditer(text) if (rank > 1 or m[1]) and _holds(kind, m[0])]
    return [(KINDS[rank], start, end) for start, rank, end in sorted(found)]


def span_features(text: str, words: int) -> list[float]:
    digits = "".join(_DIGIT.findall(text))
    n, letters = len(digits), sum(c.isalpha() for c in text)
    parts = re.split(r"\D+", text)
    return [
        1.0,
        words / MOST_WORDS,
        "@" in text,
        "@" in text and "." in text.rpartition("@")[2],
        n == 0,
        1 <= n <= 6,
        7 <= n <= 11,
        n >= 12,
        n >= 12 and luhn(digits),
        len(parts) == 4 and n <= 12 and all(p and int(p) <= 255 for p in parts),
        len(parts) > 1,
        any(c in "()-" for c in text),
        letters > 0,
        letters > n,
        any(c in "=/_#$%*&" for c in text),
        any(not (_SIGN.search(w)) for w in text.split()),
    ]


@dataclass
class Region:
    """Neighbouring words of a text, and which of them patterns have taken."""

    text: str
    words: list[tuple[int, int]]
    taken: list[bool]


def regions(text: str, spans: list[Span], around: int = 2) -> list[Region]:
    """The words near digits and @ signs, in runs."""
    found: list[Region] = []
    words = [m.span() for m in _WORD.finditer(text)] if _SIGN.search(text) else []
    near, last = [], -1
    for i, (a, b) in enumerate(words):
        if _SIGN.search(text, a, b):
            near += range(max(last + 1, i - around), min(len(words), i + around + 1))
            last = near[-1]
    starts, ends = [s for _, s, _ in spans], list(accumulate((e for _, _, e in spans), max))  # the farthest end so far
    breaks = [i for i in range(len(near)) if i == 0 or near[i] != near[i - 1] + 1]
    for a, b in zip(breaks, [*breaks[1:], len(near)], strict=False):
        run = [words[i] for i in near[a:b]]
        found.append(Region(text, run, [_touches(c, d, starts, ends) for c, d in run]))
    return found


def _touches(start: int, end: int, starts: list[int], ends: list[int]) -> bool:
    """Whether any span that starts before ``end`` ends after ``start``."""
    before = bisect_left(starts, end)
    return before > 0 and ends[before - 1] > start


def _in_runs(region: Region, longest: int = 24) -> Iterator[Region]:
    """The region in runs of few enough words to train on many of them together."""
    for a in range(0, len(region.words), longest):
        yield Region(region.text, region.words[a : a + longest], region.taken[a : a + longest])


def _features(of: list[Region]) -> np.ndarray:
    """[region, first word, words - 1, feature]; spans that do not exist have zeros."""
    longest = max(len(r.words) for r in of)
    x = np.zeros((len(of), longest, MOST_WORDS, len(span_features("", 1))), np.float32)
    for i, region in enumerate(of):
        for a in range(len(region.words)):
            for n in range(min(MOST_WORDS, len(region.words) - a)):
                x[i, a, n] = span_features(region.text[region.words[a][0] : region.words[a + n][1]], n + 1)
    return x


def _logsum(x: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class SemiMarkovField:
    """weights: [feature, kind] with kind 0 for plain text; follows: [kind before, kind]."""

    weights: np.ndarray
    follows: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """[region, first word, words - 1, kind]; -inf where there is no such span."""
        scores = x @ self.weights
        scores[x[..., 0] == 0] = -1e9
        scores[:, :, 1:, 0] = -1e9  # plain text goes word by word
        return scores

    @classmethod
    def trained(cls, of: list[Region], spans: list[list[Span]], rounds: int = 80, rate: float = 0.5) -> SemiMarkovField:
        """Fit to regions whose spans are known, by the gradient of the likelihood."""
        x, many = _features(of), len(KINDS) + 1
        model = cls(np.zeros((x.shape[-1], many)), np.zeros((many, many)))
        truth, pairs = np.zeros((*x.shape[:3], many)), np.zeros((many, many))
        for i, (region, known) in enumerate(zip(of, spans, strict=True)):
            a = before = 0
            while a < len(region.words):
                n, kind = 1, 0
                for name, start, end in known:
                    inside = [w for w in region.words[a:] if w[0] < end and w[1] > start]
                    if inside and inside[0] == region.words[a] and len(inside) <= MOST_WORDS:
                        n, kind = len(inside), KINDS.index(name) + 1
                truth[i, a, n - 1, kind] = 1
                pairs[before, kind] += 1
                a, before = a + n, kind
        ends = np.array([len(r.words) for r in of])
        rows, total = np.arange(len(of)), len(of)
        squares_w, squares_f = np.full_like(model.weights, 1e-6), np.full_like(model.follows, 1e-6)
        for _ in range(rounds):
            scores = model.scores(x)
            length = x.shape[1]
            ahead = np.full((total, length + 1, many), -1e9)  # of all ways up to a word, by last kind
            ahead[:, 0, 0] = 0
            enter = np.full((total, length, many), -1e9)
            for a in range(length):
                enter[:, a] = _logsum(ahead[:, a, :, None] + model.follows, 1)
                for n in range(min(MOST_WORDS, length - a)):
                    ahead[:, a + n + 1] = np.logaddexp(ahead[:, a + n + 1], enter[:, a] + scores[:, a, n])
            behind = np.full((total, length + 1, many), -1e9)
            behind[rows, ends] = 0
            leave = np.full((total, length, many), -1e9)  # of all ways from a word on, by its span's kind
            for a in reversed(range(length)):
                ways = [scores[:, a, n] + behind[:, a + n + 1] for n in range(min(MOST_WORDS, length - a))]
                leave[:, a] = _logsum(np.stack(ways), 0)
                onward = _logsum(leave[:, a, None, :] + model.follows, 2)
                behind[:, a] = np.where((ends == a)[:, None], behind[:, a], onward)
            whole = _logsum(ahead[rows, ends], 1)
            expected = np.zeros_like(truth)
            for n in range(MOST_WORDS):
                span = length - n
                expected[:, :span, n] = np.exp(np.minimum(enter[:, :span] + scores[:, :span, n] + behind[:, n + 1 :] - whole[:, None, None], 0))
            joint = ahead[:, :length, :, None] + model.follows + leave[:, :, None, :] - whole[:, None, None, None]
            step_w = np.einsum("ranf,rank->fk", x, truth - expected) / total - 0.001 * model.weights
            step_f = (pairs - np.exp(np.minimum(joint, 0)).sum(axis=(0, 1))) / total - 0.001 * model.follows
            squares_w += step_w**2
            squares_f += step_f**2
            model.weights += rate * step_w / np.sqrt(squares_w)
            model.follows += rate * step_f / np.sqrt(squares_f)
        return model

    def more_spans(self, region: Region) -> list[Span]:
        """The best-scoring spans among the words that no pattern has taken."""
        if all(t or not _SIGN.search(region.text, a, b) for (a, b), t in zip(region.words, region.taken, strict=True)):
            return []
        scores = self.scores(_features([region]))[0]
        scores[:, :, 1:] -= MARGIN
        for a in range(len(region.words)):
            for n in range(MOST_WORDS):
                if any(region.taken[a : a + n + 1]):
                    scores[a, n, 1:] = -1e9
        best, back = np.full((len(region.words) + 1, scores.shape[2]), -1e18), {}
        best[0, 0] = 0
        for a in range(len(region.words)):
            ways = best[a][:, None] + self.follows
            before, top = ways.argmax(axis=0), ways.max(axis=0)
            for n in range(min(MOST_WORDS, len(region.words) - a)):
                for kind in np.flatnonzero(top + scores[a, n] > best[a + n + 1]):
                    best[a + n + 1, kind] = top[kind] + scores[a, n, kind]
                    back[a + n + 1, int(kind)] = (a, int(before[kind]))
        at, kind, found = len(region.words), int(best[-1].argmax()), []
        while at:
            a, before = back[at, kind]
            if kind:
                found.append((KINDS[kind - 1], region.words[a][0], region.words[at - 1][1]))
            at, kind = a, before
        return found


def _without_country_codes(region: Region, spans: list[Span]) -> Iterator[tuple[Region, list[Span]]]:
    """The region once more with its phone numbers as people write them at home, if it has any.

    The patterns know no such numbers, so without these examples the field would not either.
    """
    codes = {start for kind, start, _ in spans if kind == "phone"}
    words = [w for w in region.words if w[0] not in codes]
    begins = {start: min((a for a, _ in words if a > start), default=end) for kind, start, end in spans if kind == "phone"}
    local = [(kind, begins.get(start, start) if kind == "phone" else start, end) for kind, start, end in spans]
    local = [s for s in local if s[1] < s[2]]
    if codes and words and any(kind == "phone" for kind, *_ in local):
        yield Region(region.text, words, [False] * len(words)), local


def train(docs: DataFrame, sample: int = 2000, most_regions: int = 4000) -> SemiMarkovField | None:
    """Fit the field to patterns' finds in about ``sample`` whole texts with digits or @ signs.

    Of their regions, ``most_regions`` drawn at random count at most. One task gathers the
    sample and trains; only the weights come back. None if no text has a digit or @ sign.
    """
    signed = docs.select(F.col("text").cast("string").alias("text")).filter(F.col("text").rlike("[0-9@]"))
    fraction = min(1.0, sample / max(signed.count(), 1))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for text in sorted(rows["text"]):
            known = pattern_spans(text)
            starts, ends = [s for _, s, _ in known], list(accumulate((e for _, _, e in known), max))
            for region in (run for whole in regions(text, known) for run in _in_runs(whole)):
                last = bisect_left(starts, region.words[-1][1])
                inside = known[bisect_right(ends, region.words[0][0]) : last]
                found += [(region, inside), *_without_country_codes(region, inside)]
        chosen = np.random.default_rng(5).permutation(len(found))[:most_regions]
        field = SemiMarkovField.trained([found[i][0] for i in chosen], [found[i][1] for i in chosen]) if found else None
        return pd.DataFrame({"field": [pickle.dumps(field)]})

    trained = signed.sample(fraction, seed=5).groupBy(F.lit(1).alias("sample")).applyInPandas(fit, "field binary").first()
    return pickle.loads(trained.field) if trained else None


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find(docs: DataFrame, sample: int = 2000) -> DataFrame:
    """Add base_spans and spans, each ``kind:start:end`` by start, comma-joined, to ``docs``.

    ``docs`` has text. Positions count code points; ends are exclusive. base_spans are the
    patterns' finds, and spans holds these and the field's. Null and empty texts have none.
    """
    model = train(docs, sample)

    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                base = pattern_spans(text) if text else []
                more = [s for r in regions(text, base) for s in model.more_spans(r)] if text and model else []
                ordered = sorted(base + more, key=lambda s: (s[1], KINDS.index(s[0])))
                rows.append((joined(base), joined(ordered)))
            yield pd.DataFrame(rows, columns=["base", "all"], dtype=object)

    found = docs.withColumn("_found", F.pandas_udf(both, "base string, all string")("text"))
    return found.withColumns({"base_spans": F.col("_found.base"), "spans": F.col("_found.all")}).drop("_found")


def document_private_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the patterns' finds, all spans."""
    found = find(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    counts = [F.regexp_count("base_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")
