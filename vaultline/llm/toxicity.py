"""Toxicity scores from boosted trees over dense features of a text.

The lexicon is learned: words, and beginnings of words, that labelled toxic
texts have far more often than others. Features are the densities of lexicon
entries, how many stand near a second-person word, and the rates of capitals,
punctuation and obfuscated words. Isotonic regression over scores of rows that
the trees did not see turns their output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.labelled import draw
from vaultline.llm.store import stored
from vaultline.llm.words import WHITE_SPACE, slices, span_codes, text_bytes, word_codes, word_spans

#: Second-person words: English, German, French, Spanish.
SECOND_PERSON = (
    "you", "your", "yours", "yourself", "u", "ur",
    "du", "dich", "dir", "dein", "deine", "ihr", "euch",
    "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre",
    "tú", "ti", "tus", "usted", "ustedes", "vosotros",
)
#: Bytes of a word's beginning that are entries of their own; 0 is the whole word.
STEMS = (0, 4, 6, 8)
_BREAKS = WHITE_SPACE + b'.,;:!?"()[]{}'


class Lexicon(NamedTuple):
    """For each of STEMS, sorted codes and their log odds."""

    codes: list[np.ndarray]
    odds: list[np.ndarray]


def _entries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    data, at = text_bytes(texts)
    start, end, first = word_spans(data, at, _BREAKS)
    return data, start, end, first, [span_codes(data, start, np.minimum(end, start + s) if s else end) for s in STEMS]


def learn_lexicon(texts: list[list[np.ndarray]], y: np.ndarray, least: int = 3, size: int = 4096) -> Lexicon:
    """Entries of the strongest odds; ``texts`` has each text's distinct codes for each of STEMS."""
    codes, odds = [], []
    n1, n0 = max(1, int(y.sum())), max(1, int((1 - y).sum()))
    for k in range(len(STEMS)):
        counts = []
        for value in (1, 0):
            own = [t[k] for t, label in zip(texts, y) if label == value]
            counts.append(np.unique(np.concatenate(own) if own else np.zeros(0, np.uint64), return_counts=True))
        (toxic, n), (clean, m) = counts
        other = np.zeros(len(toxic))
        if len(clean):
            at = np.minimum(np.searchsorted(clean, toxic), len(clean) - 1)
            other = np.where(clean[at] == toxic, m[at], 0)
        strength = np.log((n + 0.1) / n1) - np.log((other + 0.5) / n0)
        best = np.flatnonzero((n >= least) & (strength > 2))
        best = np.sort(best[np.argsort(-strength[best] * np.sqrt(n[best]), kind="stable")[:size]])
        codes.append(toxic[best])
        odds.append(strength[best])
    return Lexicon(codes, odds)


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """A row of dense features for each text; an empty text has zeros."""
    data, start, end, first, entries = _entries(texts)
    n = np.diff(first)
    sums = lambda values: np.diff(np.concatenate(([0], np.cumsum(values, dtype=float)))[first])
    per_word = lambda values: sums(values) / np.maximum(n, 1)
    second = np.isin(entries[0], word_codes(pa.array(SECOND_PERSON))[0])
    out, any_hit = [np.log1p(n)], np.zeros(len(start), bool)
    for codes, own, odds in zip(entries, lexicon.codes, lexicon.odds):
        weight = np.zeros(len(codes))
        if len(own) and len(codes):
            at = np.minimum(np.searchsorted(own, codes), len(own) - 1)
            weight = np.where(own[at] == codes, odds[at], 0)
        hit = weight > 0
        any_hit |= hit
        out += [per_word(weight), np.log1p(sums(weight)), np.log1p(sums(hit))]
    spoken = np.concatenate(([0], np.cumsum(second)))
    lo, hi = np.maximum(np.arange(len(start)) - 5, np.repeat(first[:-1], n)), np.minimum(np.arange(len(start)) + 6, np.repeat(first[1:], n))
    out.append(per_word(any_hit & (spoken[hi] > spoken[lo])))
    at = text_bytes(texts)[1]
    rate = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))[at]) / np.maximum(np.diff(at), 1)
    out.append(rate((data >= 65) & (data <= 90)))
    out.append(rate((data == 33) | (data == 63)))
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    odd = np.zeros(len(data), bool)
    odd[1:-1] = letter[:-2] & letter[2:] & ~letter[1:-1] & (data[1:-1] > 32) & (data[1:-1] < 128)
    out.append(rate(odd))
    return np.column_stack(out)


class Trees:
    """Gradient-boosted trees of fixed depth over binned features, for log loss."""

    def __init__(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32) -> None:
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
        self.depth, self.trees = depth, []
        b = self._binned(x)
        share = np.clip(np.average(y, weights=weight), 1e-4, 1 - 1e-4)
        self.base = float(np.log(share / (1 - share)))
        f = np.full(len(x), self.base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-f))
            g, h = (y - p) * weight, np.maximum(p * (1 - p), 1e-6) * weight
            node, splits = np.zeros(len(x), int), []
            for level in range(depth):
                width = 1 << level
                gain, choice = np.zeros(width), np.zeros((width, 2), int)
                choice[:, 1] = bins  # everything goes left
                for j in range(x.shape[1]):
                    at = node * (bins + 1) + b[:, j]
                    gs, hs = (np.cumsum(np.bincount(at, v, width * (bins + 1)).reshape(width, -1), 1) for v in (g, h))
                    quality = lambda a, c: a * a / (c + 1)
                    own = quality(gs, hs) + quality(gs[:, -1:] - gs, hs[:, -1:] - hs) - quality(gs[:, -1:], hs[:, -1:])
                    cut = own.argmax(1)
                    top = own[np.arange(width), cut]
                    better = top > gain + 1e-9
                    gain[better], choice[better] = top[better], np.column_stack([np.full(width, j), cut])[better]
                splits.append(choice)
                node = 2 * node + (b[np.arange(len(x)), choice[node, 0]] > choice[node, 1])
            leaves = rate * np.bincount(node, g, 1 << depth) / (np.bincount(node, h, 1 << depth) + 1)
            self.trees.append((splits, leaves))
            f += leaves[node]

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(self.edges, x.T)])

    def output(self, x: np.ndarray) -> np.ndarray:
        b, f, rows = self._binned(x), np.full(len(x), self.base), np.arange(len(x))
        for splits, leaves in self.trees:
            node = np.zeros(len(x), int)
            for choice in splits:
                node = 2 * node + (b[rows, choice[node, 0]] > choice[node, 1])
            f += leaves[node]
        return f


def isotonic(raw: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising function of ``raw`` that is nearest to ``y``."""
    order = np.argsort(raw, kind="stable")
    blocks: list[list[float]] = []  # mean, weight, lowest and highest raw
    for r, v, w in zip(raw[order].tolist(), y[order].tolist(), weight[order].tolist()):
        blocks.append([v, w, r, r])
        while len(blocks) > 1 and (blocks[-2][0] >= blocks[-1][0] or blocks[-2][3] == blocks[-1][2]):
            v2, w2, _, hi = blocks.pop()
            v1, w1, lo, _ = blocks.pop()
            blocks.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, lo, hi])
    return np.array([x for b in blocks for x in b[2:]]), np.array([b[0] for b in blocks for _ in range(2)])


class ToxicityModel:
    """Fitted on a bounded sample; every row's features come from a lexicon learned without it."""

    def __init__(self, texts: pa.Array, y: np.ndarray, weight: np.ndarray, folds: int = 5) -> None:
        _, _, _, first, entries = _entries(texts)
        sets = [[np.unique(e[a:b]) for e in entries] for a, b in zip(first[:-1], first[1:])]
        fold = np.empty(len(y), int)
        for label in (0, 1):  # each fold has its share of both labels
            own = np.flatnonzero(y == label)
            fold[own] = np.arange(len(own)) % folds
        x = np.zeros((len(y), features(texts[:0], learn_lexicon([], y[:0])).shape[1]))
        for k in range(folds):
            own, rest = np.flatnonzero(fold == k), np.flatnonzero(fold != k)
            x[own] = features(texts.take(pa.array(own)), learn_lexicon([sets[i] for i in rest], y[rest]))
        raw = np.zeros(len(y))
        for k in range(folds):
            own, rest = fold == k, fold != k
            raw[own] = Trees(x[rest], y[rest], weight[rest]).output(x[own])
        self.points = isotonic(raw, y, weight)
        self.trees, self.lexicon = Trees(x, y, weight), learn_lexicon(sets, y)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probabilities; a thousandth of the plain logistic keeps the order within a step."""
        raw = self.trees.output(features(texts, self.lexicon))
        return 0.999 * np.interp(raw, *self.points) + 0.001 / (1 + np.exp(-np.clip(raw, -30, 30)))


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic", bound: int = 3000) -> DataFrame:
    """``doc_id, score`` for every row of ``doc_id, text``: the probability that its label is 1.

    ``usable`` picks the rows of ``labels`` that may teach, of which at most
    ``bound`` of each label do. Null and empty texts are scored like any text.
    Without labels of both kinds every score is the share of label 1, or 0.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    taught = stored(rows.join(F.broadcast(draw(labels, label, usable, bound)), "doc_id"), "taught").orderBy("doc_id").toArrow()
    y, weight = taught["label"].to_numpy().astype(float), taught["weight"].to_numpy().astype(float)
    model = ToxicityModel(taught["text"].combine_chunks(), y, weight) if len(set(y)) == 2 else None
    flat = float(np.average(y, weights=weight)) if len(y) else 0.0
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of bounded size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for piece in slices(batch, "text", 1 << 21):
                texts = piece.column("text")
                scores = own.score(texts) if own else np.full(len(texts), flat)
                yield pa.RecordBatch.from_pydict({"doc_id": piece.column("doc_id"), "score": pa.array(scores, pa.float64())})

    return rows.mapInArrow(score, "doc_id bigint, score double")
