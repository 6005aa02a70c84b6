"""Find benchmark items in documents, also when words were changed.

Documents and items are compared in a latent space: a randomised singular
value decomposition of the TF-IDF weights of all passages, over the items'
words. One pass over the corpus sums up passage counts and the product of the
count matrix with its transpose and a random matrix, which spans the leading
singular vectors; a second pass looks for windows whose cosine with an item is
high. What it finds is then checked word by word: the longest common
subsequence, and whether the item's answer (its last words) is there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.words import PUNCTUATION, WHITE_SPACE, slices, word_codes

_BREAKS = WHITE_SPACE + PUNCTUATION
_STEP = 16  # words; a passage is two steps
_RANK = 128


class Items(NamedTuple):
    """One block of benchmark items, shortest first: ids, word codes, and the sorted distinct codes of all of them."""

    ids: list[int]
    words: list[np.ndarray]
    vocabulary: np.ndarray


def _read_items(rows: list, least_words: int) -> Items:
    codes, first = word_codes(pa.array([r["text"] for r in rows], pa.string()), _BREAKS)
    words = [codes[a:b] for a, b in zip(first[:-1], first[1:])]
    long = sorted((i for i, w in enumerate(words) if len(w) >= least_words), key=lambda i: len(words[i]))
    return Items([rows[i]["item_id"] for i in long], [words[i] for i in long], np.unique(np.concatenate([words[i] for i in long])) if long else codes[:0])


def _places(codes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Each code's place in the vocabulary, or its size for other words."""
    at = np.minimum(np.searchsorted(vocabulary, codes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == codes, at, len(vocabulary))


def _steps(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each step of each text starts among the words, and the texts' first steps."""
    counts = -(-np.diff(first) // _STEP)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    text = np.repeat(np.arange(len(counts)), counts)
    return first[text] + (np.arange(bounds[-1]) - bounds[text]) * _STEP, bounds


def _step_words(places: np.ndarray, heads: np.ndarray, nothing: int) -> np.ndarray:
    """A row for each step with the places of its words, filled up with ``nothing``."""
    nth = np.arange(_STEP)
    at = heads[:, None] + nth
    return np.where(nth < np.diff(np.append(heads, len(places)))[:, None], places[np.minimum(at, len(places) - 1)], nothing)


def _joined(table: np.ndarray, steps: np.ndarray, join: np.ufunc = np.add) -> np.ndarray:
    """The sum, or what else ``join`` makes, of the table's rows for the words of each step."""
    out = table[steps[:, 0]]
    for k in range(1, steps.shape[1]):
        join(out, table[steps[:, k]], out=out)
    return out


def latent_axes(docs: DataFrame, items: Items, seed: int = 11, parts: int = 16) -> np.ndarray:
    """The vector of each of the vocabulary's words in the latent space.

    Every task sums up one table of the size of the items' vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(items.vocabulary)  # of one block of items
    n = len(items.vocabulary)
    random = np.random.default_rng(seed).normal(size=(n + 1, _RANK)).astype(np.float32)
    random[n] = 0

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, table, passages = shared.value, np.zeros((n, _RANK + 1), np.float32), 0
        for batch in batches:
            for piece in slices(batch, "text", 1 << 17):
                codes, first = word_codes(piece.column("text"), _BREAKS)
                if not len(codes):
                    continue
                at = _places(codes, vocabulary)
                heads, _ = _steps(first)
                passages += len(heads)
                words = np.sort(_step_words(at, heads, n), axis=1)
                words[:, 1:][words[:, 1:] == words[:, :-1]] = n  # each word counts once in a passage
                passage, nth = np.nonzero(words < n)
                word = words[passage, nth]
                if not len(word):
                    continue
                sums = np.ones((len(heads), _RANK + 1), np.float32)
                sums[:, :_RANK] = _joined(random, words)
                order = np.argsort(word, kind="stable")
                own = word[order]
                starts = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
                table[own[starts]] += np.add.reduceat(sums[passage[order]], starts, axis=0)
        if passages:
            cut = np.array_split(table, parts)
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(parts), pa.int32()), "passages": pa.array([passages] * parts, pa.int64()), "sums": pa.array([c.tobytes() for c in cut], pa.binary())})

    def total(key: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages, out = 0, 0.0
        for batch in rows:
            for count, sums in zip(batch.column("passages"), batch.column("sums")):
                passages, out = passages + count.as_py(), out + np.frombuffer(sums.as_buffer(), np.float32).astype(float)
        yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int32()), "passages": pa.array([passages], pa.int64()), "sums": pa.array([out.tobytes()], pa.binary())})

    shape = "part int, passages bigint, sums binary"
    found = sorted(docs.select("text").mapInArrow(gather, shape).groupBy("part").applyInArrow(total, shape).collect(), key=lambda r: r["part"])
    if not found:
        return np.zeros((n, 1), np.float32)
    table = np.concatenate([np.frombuffer(r["sums"]) for r in found]).reshape(n, _RANK + 1)
    weight = np.log((1 + found[0]["passages"]) / (1 + table[:, _RANK]))
    axes, _ = np.linalg.qr(weight[:, None] * table[:, :_RANK])
    # Words count by direction and rarity; otherwise a few very frequent ones fill the leading axes.
    return (axes / np.maximum(np.linalg.norm(axes, axis=1, keepdims=True), 1e-9) * weight[:, None] ** 3).astype(np.float32)


def word_bits(words: list[int]) -> dict[int, int]:
    """For each distinct word, a bit for each place where it stands."""
    where: dict[int, int] = {}
    for i, word in enumerate(words):
        where[word] = where.get(word, 0) | 1 << i
    return where


def common_words(where: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence of ``words`` and the ``size`` words whose places ``where`` has."""
    row = full = (1 << size) - 1
    for places in filter(None, map(where.get, words)):
        hit = row & places
        row = (row + hit | row - hit) & full
    return size - row.bit_count()


class Overlap:
    """Tells around which steps enough of an item's distinct words stand, for all steps and items at once.

    A word of an item is a bit; items of more than 64 distinct words take several columns of bits.
    """

    def __init__(self, items: Items, least: float) -> None:
        sets, size = [np.unique(w) for w in items.words], np.array([len(w) for w in items.words])
        columns = [-(-len(own) // 64) for own in sets]
        self._first = np.cumsum([0, *columns])
        self._bits = np.zeros((len(items.vocabulary) + 1, self._first[-1]), np.uint64)
        for first, own in zip(self._first.tolist(), sets):
            nth = np.arange(len(own))
            self._bits[np.searchsorted(items.vocabulary, own), first + nth // 64] = np.uint64(1) << (nth % 64).astype(np.uint64)
        # Every distinct word that is missing leaves at least one place of the item unmatched.
        self._least = np.array([len(s) for s in sets]) - (1 - least) * size - 1e-9
        self._around = np.repeat(-(-size // _STEP), columns)  # rises, as the items' sizes do

    def enough(self, steps: np.ndarray) -> np.ndarray:
        """For each step and item, whether the text around the step has enough words of the item."""
        own, found = _joined(self._bits, steps, np.bitwise_or), np.empty((len(steps), len(self._around)), np.uint8)
        for far in np.unique(self._around).tolist():
            columns = slice(*np.searchsorted(self._around, [far, far + 1]))
            near, span, width = np.pad(own[:, columns], ((far, far + 1), (0, 0))), 1, 2 * far + 2
            while 2 * span <= width:
                near, span = near[:-span] | near[span:], 2 * span
            found[:, columns] = np.bitwise_count(near[: len(steps)] | near[width - span : width - span + len(steps)])
        return np.add.reduceat(found, self._first[:-1], axis=1, dtype=np.int32) >= self._least


def find_items(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.1, copied: float = 0.7, reworded: float = 0.5, least_words: int = 8, block: int = 500) -> DataFrame:
    """``doc_id, item_id, common`` for each document and benchmark item found in it.

    ``common`` is the share of the item's words that the document has in the
    same order in one place. An item counts as found from ``copied`` on, or
    from ``reworded`` on if most of its last quarter, the answer, is there too.
    Null texts have no words; items of fewer than ``least_words`` words can't
    be told from ordinary text and are never found. Items are searched in
    blocks of ``block``, each against all documents.

    ``cosine`` only chooses what is compared word by word. A 16-word item with
    half of its words kept, among 16 other words of equal weight, has 0.35.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    found = docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, common double")
    known = benchmark.where("text is not null").select(F.col("item_id").cast("bigint"), "text").distinct()
    blocks = -(-known.count() // block)
    for k in range(blocks):
        items = _read_items(known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect(), least_words)
        if items.ids:
            found = found.union(_search(docs, items, latent_axes(docs, items), cosine, copied, reworded))
    return found.groupBy("doc_id", "item_id").agg(F.max("common").alias("common"))


def _search(docs: DataFrame, items: Items, axes: np.ndarray, cosine: float, copied: float, reworded: float) -> DataFrame:
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    table = np.vstack([axes, np.zeros((1, axes.shape[1]), np.float32)])
    # Long items are looked for by each of their passages.
    parts = [(i, w[a : a + 2 * _STEP]) for i, w in enumerate(items.words) for a in range(0, max(1, len(w) - _STEP), _STEP)]
    wanted = unit(np.array([table[_places(w, items.vocabulary)].sum(0) for _, w in parts])).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast((items, table, wanted, np.array([i for i, _ in parts])))  # of one block of items

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, table, wanted, owner = shared.value
        lists = [w.tolist() for w in items.words]
        bits, answers = [word_bits(w) for w in lists], [set(w[-max(1, len(w) // 4) :]) for w in lists]
        overlap = Overlap(items, min(copied, reworded))
        for batch in batches:
            for piece in slices(batch, "text", 1 << 17):
                codes, first = word_codes(piece.column("text"), _BREAKS)
                if not len(codes):
                    continue
                heads, bounds = _steps(first)
                steps = _step_words(_places(codes, items.vocabulary), heads, len(items.vocabulary))
                sums, enough = _joined(table, steps), overlap.enough(steps)
                last = np.zeros(len(heads), bool)
                last[bounds[1:][np.diff(bounds) > 0] - 1] = True
                window = sums.copy()
                window[:-1] += np.where(last[:-1, None], 0, sums[1:])
                text = np.repeat(np.arange(len(first) - 1), np.diff(bounds))
                best: dict[tuple[int, int], float] = {}
                for lo in range(0, len(window), 4096):
                    near = (unit(window[lo : lo + 4096]) @ wanted.T >= cosine) & enough[lo : lo + 4096, owner]
                    for w, part in np.argwhere(near).tolist():
                        i, t = int(owner[part]), int(text[lo + w])
                        size = len(lists[i])
                        if best.get((t, i), 0) >= 1:
                            continue
                        at = int(heads[lo + w])
                        region = codes[max(int(first[t]), at - size) : min(int(first[t + 1]), at + 2 * _STEP + size)].tolist()
                        common = common_words(bits[i], size, region) / size
                        if common >= copied or common >= reworded and len(answers[i].intersection(region)) >= 0.75 * len(answers[i]):
                            best[t, i] = max(best.get((t, i), 0), common)
                ids = piece.column("doc_id")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([ids[t].as_py() for t, _ in best], pa.int64()),
                    "item_id": pa.array([items.ids[i] for _, i in best], pa.int64()),
                    "common": pa.array(list(best.values()), pa.float64()),
                })

    return docs.mapInArrow(search, "doc_id bigint, item_id bigint, common double")
