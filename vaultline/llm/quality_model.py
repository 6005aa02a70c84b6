"""Quality scores from random-indexing word vectors and a small network.

Every word has a fixed sparse random index vector; its word vector is the sum
of its neighbours' index vectors over the whole corpus. A document is the mean
of its words' vectors and the mean product of successive ones. A two-layer
network learns from a bounded labelled sample; a temperature fitted on rows it
did not see turns its output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.labelled import draw
from vaultline.llm.store import stored
from vaultline.llm.words import PUNCTUATION, WHITE_SPACE, slices, span_codes, text_bytes, word_spans

BUCKETS, WIDTH = 1 << 14, 32
_LETTERS = bytes(b for b in range(256) if b not in PUNCTUATION and b not in WHITE_SPACE)
_SLICES = 16


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vocabulary bucket of every word and every run of punctuation, and each text's first one."""
    data, at = text_bytes(texts)
    start, end, _ = word_spans(data, at, WHITE_SPACE + PUNCTUATION)
    marks, stops, _ = word_spans(data, at, WHITE_SPACE + _LETTERS)
    codes = np.concatenate([span_codes(data, start, end, False), span_codes(data, marks, stops)])
    places = np.concatenate([start, marks])
    order = np.argsort(places, kind="stable")
    return (codes[order] >> np.uint64(50)).astype(np.uint16), np.searchsorted(places[order], at)


def _index_vectors(seed: int = 5, ones: int = 4) -> np.ndarray:
    rng = np.random.default_rng(seed)
    vectors = np.zeros((BUCKETS, WIDTH), np.float32)
    for _ in range(ones):
        vectors[np.arange(BUCKETS), rng.integers(0, WIDTH, BUCKETS)] += rng.choice([-1, 1], BUCKETS)
    return vectors


def word_vectors(docs: DataFrame, reach: int = 2) -> np.ndarray:
    """Unit vectors of all vocabulary buckets, from every word of every text.

    Each task sums up its own table of fixed size; the tables are summed by slices.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, table, any_ = _index_vectors(), np.zeros((BUCKETS, WIDTH), np.float32), False
        for batch in batches:
            for piece in slices(batch, "text", 1 << 21):
                words, first = _buckets(piece.column("text"))
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                for k in range(1, reach + 1):
                    near = text[k:] == text[:-k]
                    left, right = words[:-k][near], words[k:][near]
                    for a, b in ((left, right), (right, left)):
                        if len(a):
                            order = np.argsort(a, kind="stable")
                            own = a[order]
                            heads = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
                            table[own[heads]] += np.add.reduceat(index[b[order]], heads, axis=0)
                            any_ = True
        if any_:
            parts = np.split(table, _SLICES)
            yield pa.RecordBatch.from_pydict({"slice": pa.array(range(_SLICES), pa.int32()), "sums": pa.array([p.tobytes() for p in parts], pa.binary())})

    def total(key: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(BUCKETS // _SLICES * WIDTH)
        for batch in rows:
            for sums in batch.column("sums"):
                out += np.frombuffer(sums.as_buffer(), np.float32)
        yield pa.RecordBatch.from_pydict({"slice": pa.array([key[0].as_py()], pa.int32()), "sums": pa.array([out.tobytes()], pa.binary())})

    parts = docs.select("text").mapInArrow(gather, "slice int, sums binary").groupBy("slice").applyInArrow(total, "slice int, sums binary").collect()
    table = np.zeros((_SLICES, BUCKETS // _SLICES * WIDTH))
    for row in parts:
        table[row["slice"]] = np.frombuffer(row["sums"])
    table = table.reshape(BUCKETS, WIDTH)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``doc_id, vector`` for every row; a text without words pools to zeros."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)  # of fixed size

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for piece in slices(batch, "text", 1 << 21):
                words, first = _buckets(piece.column("text"))
                own = np.vstack([table[words], np.zeros((2, WIDTH), np.float32)])
                out = np.zeros((piece.num_rows, 2 * WIDTH + 1), np.float32)
                size = np.diff(first)
                full = np.flatnonzero(size)
                if len(full):
                    # Sums over each text; empty texts take no room between the others.
                    out[full, :WIDTH] = np.add.reduceat(own[:-2], first[full], axis=0) / size[full, None]
                    pairs = own[:-2] * own[1:-1]
                    pairs[first[full] + size[full] - 1] = 0
                    out[full, WIDTH:-1] = np.add.reduceat(pairs, first[full], axis=0) / size[full, None]
                out[:, -1] = np.log1p(size) / 10
                yield pa.RecordBatch.from_pydict({"doc_id": piece.column("doc_id"), "vector": pa.array([v.tobytes() for v in out], pa.binary())})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pool, "doc_id bigint, vector binary")


class Network:
    """Two layers over standardised inputs; ``temperature`` scales the output before the logistic."""

    def __init__(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(x))
        held, own = order[: len(x) // 5], order[len(x) // 5 :]
        self.mean, self.scale = x[own].mean(0), x[own].std(0) + 1e-6
        z = (x - self.mean) / self.scale
        shapes = ((x.shape[1], hidden), (hidden,), (hidden,), (1,))
        self.layers = [rng.normal(0, (2 / x.shape[1]) ** 0.5, shapes[0]), np.zeros(hidden), rng.normal(0, (1 / hidden) ** 0.5, hidden), np.zeros(1)]
        m, v, t = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes], 0
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(own), max(1, len(own) // 64)):
                a, b, c, d = self.layers
                h = np.maximum(z[batch] @ a + b, 0)
                error = (1 / (1 + np.exp(-np.clip(h @ c + d, -30, 30))) - y[batch]) * weight[batch] / weight[batch].sum()
                back = np.outer(error, c) * (h > 0)
                grads = [z[batch].T @ back + 1e-4 * a, back.sum(0), h.T @ error + 1e-4 * c, error.sum(keepdims=True)]
                t += 1
                for i, g in enumerate(grads):
                    m[i] = 0.9 * m[i] + 0.1 * g
                    v[i] = 0.999 * v[i] + 0.001 * g * g
                    self.layers[i] = self.layers[i] - 3e-3 * (m[i] / (1 - 0.9**t)) / (np.sqrt(v[i] / (1 - 0.999**t)) + 1e-8)
        self.temperature = 1.0
        if len(held):
            raw, choices = self.output(x[held]), np.geomspace(0.25, 8, 41)
            loss = [np.average(np.logaddexp(0, np.where(y[held] > 0, -raw, raw) / t), weights=weight[held]) for t in choices]
            self.temperature = float(choices[int(np.argmin(loss))])

    def output(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.maximum((x - self.mean) / self.scale @ a + b, 0) @ c + d

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.output(x) / self.temperature, -30, 30)))


def score_quality(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality", bound: int = 6000) -> DataFrame:
    """``doc_id, score`` for every row of ``doc_id, text``: the probability that its label is 1.

    ``usable`` picks the rows of ``labels`` that may teach, of which at most
    ``bound`` of each label do. Null and empty texts are scored like any text.
    Without labels of both kinds every score is the share of label 1, or 0.5.
    """
    vectors = stored(pooled(docs, word_vectors(docs)), "vectors")
    taught = vectors.join(F.broadcast(draw(labels, label, usable, bound)), "doc_id").select("vector", "label", "weight").toPandas()
    y, weight = taught["label"].to_numpy(float), taught["weight"].to_numpy(float)
    network = None
    if len(set(y)) == 2:
        network = Network(np.vstack([np.frombuffer(v, np.float32) for v in taught["vector"]]).astype(float), y, weight)
    flat = float(np.average(y, weights=weight)) if len(y) else 0.5

    @F.pandas_udf("double")
    def score(vector: pd.Series) -> pd.Series:
        if network is None or not len(vector):
            return pd.Series(flat, index=vector.index, dtype=float)
        return pd.Series(network.probability(np.vstack([np.frombuffer(v, np.float32) for v in vector]).astype(float)))

    return vectors.select("doc_id", score("vector").alias("score"))
