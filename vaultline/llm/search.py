"""Ranked lexical search over all documents, with exact results.

Each task indexes its documents: for every term a posting list, whose
documents are clustered by similarity into blocks. A block's summary holds the
largest weight of each coordinate (term) among its documents, so a query's
product with the summary bounds the score of each of them. A query opens a
block only if that bound reaches its tenth-best score so far. Lists are taken
by falling contribution and end where all the remaining ones together could
not reach that score.

All scores are 64-bit integers, so bounds are exact and results do not depend
on how documents are dealt over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.store import stored
from vaultline.llm.words import mix, slices, word_codes

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())

#: A null id while documents are ranked: before all others.
_NO_ID = -(1 << 63)

_DEPTH = 64
_UNIT = 1_000_000_000
_B = 75


def term_weight(n_docs: int, df: int) -> int:
    """How much a term counts that ``df`` of ``n_docs`` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


def term_values(times: np.ndarray, n: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What one unit of weight gives for a term that occurs ``times`` in a document of ``n`` terms."""
    norm = 100 - _B + (_B * n * n_docs) // n_terms
    return (_UNIT * times) // (1000 * times + 8 * norm)


class Index:
    """Posting lists of one task's documents, blocked and summarised when a query first opens them."""

    def __init__(self, at: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int, block: int = 32) -> None:
        """``terms[at[d]:at[d + 1]]`` are the sorted terms of document d, ``values`` what one unit of weight gives for each."""
        self.at, self.terms, self.values, self._block = at, terms, values, block
        self.size = np.diff(at)
        owner = np.repeat(np.arange(len(self.size)), self.size)
        order = np.argsort(terms, kind="stable")
        self._docs = owner[order]
        self._list = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, np.int64)
        filled = np.flatnonzero(np.diff(self._list))
        if len(filled):
            self.most[filled] = np.maximum.reduceat(values[order], self._list[filled])
        # Documents as points: each term adds its value to one of a few axes, with a sign.
        code = mix(terms.astype(np.uint64) + np.uint64(1))
        signed = np.where(code >> np.uint64(63), -1.0, 1.0) * values
        axis = owner * _DEPTH + (code % np.uint64(_DEPTH)).astype(np.int64)
        points = np.bincount(axis, signed, len(self.size) * _DEPTH).reshape(-1, _DEPTH).astype(np.float32)
        self._points = points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
        self._blocks: dict[int, tuple] = {}

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the terms of ``docs`` lie, and where each document begins among them."""
        size = self.size[docs]
        heads = np.cumsum(size) - size
        return np.arange(int(size.sum())) + np.repeat(self.at[docs] - heads, size), heads

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents by block, the blocks' starts, and their summaries: terms, largest values, starts."""
        if term not in self._blocks:
            docs = self._docs[self._list[term] : self._list[term + 1]]
            count = max(1, min(64, len(docs) // self._block, (1 << 24) // len(self.most)))
            if count > 1:
                seeds = docs[(np.arange(count) * len(docs)) // count]
                nearest = (self._points[docs] @ self._points[seeds].T).argmax(1)
                order = np.argsort(nearest, kind="stable")
                docs, nearest = docs[order], nearest[order]
                starts = np.flatnonzero(np.concatenate(([True], nearest[1:] != nearest[:-1])))
            else:
                starts = np.zeros(1, np.int64)
            where, _ = self.entries(docs)
            width = len(self.most)
            label = np.repeat(np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(docs)))), self.size[docs])
            largest = np.zeros(len(starts) * width, np.int32)
            np.maximum.at(largest, label * width + self.terms[where], self.values[where].astype(np.int32))
            place = np.flatnonzero(largest)
            self._blocks[term] = docs, starts, (place % width).astype(np.int32), largest[place], np.searchsorted(place, np.arange(len(starts)) * width)
        return self._blocks[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, top: "Best") -> None:
        """Offer to ``top`` every document that could still be among the best for a query."""
        gain = weights * self.most[terms]
        order = np.argsort(-gain, kind="stable")
        left = np.cumsum(gain[order][::-1])[::-1]
        weight = np.zeros(len(self.most), np.int64)
        weight[terms] = weights
        seen = np.zeros(len(self.size), bool)
        for term, rest in zip(terms[order].tolist(), left.tolist()):
            if rest < top.least:
                break
            docs, starts, coordinates, largest, heads = self.blocks(term)
            bounds = np.add.reduceat(weight[coordinates] * largest, heads)
            ends = np.append(starts[1:], len(docs))
            for k in np.argsort(-bounds, kind="stable").tolist():
                if bounds[k] < top.least:
                    break
                new = docs[starts[k] : ends[k]]
                new = new[~seen[new]]
                if len(new):
                    seen[new] = True
                    where, first = self.entries(new)
                    top.offer(np.add.reduceat(weight[self.terms[where]] * self.values[where], first), new)


class Best:
    """The best documents of one query so far: highest score first, equal scores by ascending id."""

    def __init__(self, size: int) -> None:
        self._size, self.least = size, 1
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.names = self.ids

    def offer(self, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.concatenate((self.scores, scores[good])), np.concatenate((self.ids, self.names[docs[good]]))
        order = np.lexsort((ids, -scores))[: self._size]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self._size:
            self.least = int(self.scores[-1])


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` terms in all, and ``terms`` (places in the sorted ``vocabulary``) with how often each occurs."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                codes, first = word_codes(piece.column("text"), BREAKS)
                place = np.minimum(np.searchsorted(vocabulary, codes), size - 1)
                known = vocabulary[place] == codes
                owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
                both, times = np.unique(owner[known] * size + place[known], return_counts=True)
                at = pa.array(np.searchsorted(both, np.arange(len(first)) * size), pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": piece.column("doc_id"), "n": pa.array(np.diff(first), pa.int64()),
                    "terms": pa.ListArray.from_arrays(at, pa.array(both % size, pa.int32())), "times": pa.ListArray.from_arrays(at, pa.array(times, pa.int32())),
                })

    return docs.mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, times array<int>")


def _best(postings: DataFrame, queries: list[tuple[int, np.ndarray, np.ndarray]], corpus: tuple[int, int, int], top: int, held: int = 1 << 22) -> DataFrame:
    """Each task's best documents: ``item, doc_id, score``. An index holds about ``held`` postings."""
    n_docs, all_terms, vocabulary = corpus

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in queries]
        waiting, size = [], 0

        def search() -> None:
            table = pa.Table.from_batches(waiting).combine_chunks()
            terms, times = table["terms"].combine_chunks(), table["times"].combine_chunks()
            sizes = terms.value_lengths().to_numpy()
            values = term_values(times.flatten().to_numpy().astype(np.int64), np.repeat(table["n"].to_numpy(), sizes), n_docs, all_terms)
            index = Index(np.append(0, np.cumsum(sizes, dtype=np.int64)), terms.flatten().to_numpy(), values, vocabulary)
            ids = table["doc_id"].to_numpy()
            for found, (_, own, weights) in zip(best, queries):
                found.names = ids
                index.search(own, weights, found)

        for batch in batches:
            waiting.append(batch)
            size += len(batch.column("terms").flatten())
            if size > held:
                search()
                waiting, size = [], 0
        if size:
            search()
        items = np.repeat(np.array([q[0] for q in queries], np.int64), [len(b.ids) for b in best])
        ids, scores = np.concatenate([b.ids for b in best]), np.concatenate([b.scores for b in best])
        yield pa.RecordBatch.from_pydict({"item": pa.array(items), "doc_id": pa.array(ids), "score": pa.array(scores)})

    return postings.mapInArrow(rank, "item bigint, doc_id bigint, score bigint")


def _ranked(docs: DataFrame, items: list[tuple[int, str]], top: int) -> DataFrame | None:
    """``item, doc_id, score`` of each task's best documents, or None if no item has a term of the corpus."""
    codes, first = word_codes(pa.array([text for _, text in items], pa.large_string()), BREAKS)
    vocabulary = np.unique(codes)
    if not len(vocabulary):
        return None
    postings = stored(_postings(docs, vocabulary), "postings")
    n_docs, all_terms = postings.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row["term"]] = term_weight(n_docs, row["count"])
    if not weights.any():
        return None
    queries = []
    for (item, _), a, b in zip(items, first[:-1].tolist(), first[1:].tolist()):
        terms, times = np.unique(np.searchsorted(vocabulary, codes[a:b]), return_counts=True)
        queries.append((item, terms, times * weights[terms]))
    return stored(_best(postings, queries, (n_docs, all_terms, len(vocabulary)), top), "best")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, block_bytes: int = 1 << 22) -> DataFrame:
    """The ``top`` documents for each row of ``items``: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other
    columns are ignored. Only A-Z are lower-cased. Scores follow BM25 in whole
    numbers. Documents without a common term are left out, so an item can have
    fewer rows, or none if its text is null or empty. Equal scores go by
    ascending ``doc_id``, null first. Each row of either table counts for
    itself, repeated or not. Items are taken in blocks of about ``block_bytes``
    of text, each against all documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc_id"), "text")
    items = stored(items.select(F.monotonically_increasing_id().alias("item"), "item_id", "text"), "items")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    found = spark.createDataFrame([], "item bigint, doc_id bigint, score bigint")
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k).where("text is not null")
        best = _ranked(docs, [(r["item"], r["text"]) for r in block.select("item", "text").collect()], top)
        found = found if best is None else found.union(best)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(items.select("item", "item_id"), "item").select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")
