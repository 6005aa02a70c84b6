"""Remove every byte that lies in a long string which also starts somewhere else.

Each window of ``width`` bytes takes the least hash among its short grams as
its key, so equal windows have equal keys. Successive windows with one key form
a stretch. Stretches with equal bytes are repeats as they are and count as one
from then on. Different stretches with a common key are indexed together: their
suffixes are sorted into a run-compressed Burrows-Wheeler transform, match
lengths are taken at the run heads only, and streaming over the text gives all
the others, one less with every byte. Keys that very many different stretches
have (a passage in thousands of surroundings) are not indexed at one place:
Spark counts the codes of all their windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.store import Scratch, stored
from vaultline.llm.words import mix, slices, span_codes, text_bytes

_GRAM = 16
_MOST = 300  # windows in a stretch; longer ones are cut


def window_keys(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The least gram hash of every window, and the hash of every gram."""
    word = data.astype(np.uint64)
    for k in (1, 2, 4):
        word = word[:-k] | word[k:] << np.uint64(8 * k)
    least = hashes = mix(word[:-8] * np.uint64(0x9E3779B97F4A7C15) + mix(word[8:]))
    span, grams = 1, width - _GRAM + 1
    while 2 * span <= grams:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return (np.minimum(least[: len(data) - width + 1], least[grams - span :]) if grams > span else least), hashes


def match_lengths(texts: list[bytes]) -> list[np.ndarray]:
    """For each place of each text, the longest match that starts at another place of any text."""
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.uint16) + np.uint16(1)
    symbols[ends - 1] = 0
    n, longest = len(symbols), int(sizes.max())
    left = np.repeat(ends - 1, sizes) - np.arange(n)
    padded, key = np.concatenate([symbols, np.zeros(7, np.uint16)]).astype(np.int64), np.zeros(n, np.int64)
    for k in range(7):  # symbols of 9 bits
        key = key << 9 | padded[k : n + k]
    packed = np.concatenate([key, np.zeros(longest + 8, np.int64)])
    order, slots, rank, step = np.argsort(key, kind="stable"), np.arange(n), np.empty(n, np.int64), 7
    own, key = order, key[order]
    while True:
        new = np.concatenate(([True], key[1:] != key[:-1]))
        rank[own] = np.maximum.accumulate(np.where(new, slots, 0))
        slots = slots[~new | ~np.append(new[1:], True)]  # only suffixes that are still equal to others are sorted on
        if step > longest or not len(slots):
            break
        own = order[slots]
        key = rank[own] << 32 | np.where(own + step < n, rank[np.minimum(own + step, n - 1)] + 1, 0)
        by = np.argsort(key, kind="stable")
        own, key = own[by], key[by]
        order[slots] = own
        step *= 2

    before = symbols[order - 1]
    head = np.concatenate(([True], before[1:] != before[:-1])) | (before == 0)
    at = np.flatnonzero(head)
    here, there = order[at], order[at - 1]
    length, open_ = np.zeros(len(at), np.int64), np.flatnonzero(at > 0)
    bounds = 1 << 9 * np.arange(7)
    while len(open_):
        differ = packed[here[open_] + length[open_]] ^ packed[there[open_] + length[open_]]
        run = 7 - np.searchsorted(bounds, differ, "right")
        length[open_] += run
        open_ = open_[(run == 7) & (length[open_] < np.minimum(left[here[open_]], left[there[open_]]))]
    length = np.minimum(length, np.minimum(left[here], left[there]))
    length[at == 0] = 0
    sampled = np.full(n, -1)
    sampled[here] = here
    sampled = np.maximum.accumulate(sampled)
    heads = np.zeros(n, np.int64)
    heads[here] = length
    previous = np.maximum(heads[sampled] - (np.arange(n) - sampled), 0)
    longest_match = previous.copy()
    longest_match[order[:-1]] = np.maximum(previous[order[:-1]], previous[order[1:]])
    return [longest_match[e - s : e - 1] for s, e in zip(sizes.tolist(), ends.tolist())]


def _stretches(rows: DataFrame, width: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", 1 << 19):
                data, at = text_bytes(piece.column("text"))
                if len(data) < width:
                    continue
                keys, hashes = window_keys(data, width)
                place = np.arange(len(keys))
                text = np.searchsorted(at, place, "right") - 1
                whole = place + width <= at[text + 1]  # windows don't cross texts
                new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])))
                start = np.maximum.accumulate(np.where(new, place, 0))
                heads = np.flatnonzero(whole & (new | ((place - start) % _MOST == 0)))
                bounds = np.concatenate(([0], np.cumsum(whole)))
                after = np.append(heads[1:], len(keys))
                count = bounds[after] - bounds[heads]
                # A window can only recur within its stretch if the key's gram both opens and closes windows there.
                opens, closes = (np.concatenate(([0], np.cumsum(h == keys))) for h in (hashes[: len(keys)], hashes[-len(keys) :]))
                loops = (opens[heads + count] > opens[heads]) & (closes[heads + count] > closes[heads])
                yield pa.RecordBatch.from_pydict({
                    "row": piece.column("row").take(pa.array(text[heads])), "key": pa.array(keys[heads].view(np.int64)),
                    "content": pa.array(span_codes(data, heads, heads + count + width - 1, False).view(np.int64)),
                    "start": pa.array(heads - at[text[heads]]), "count": pa.array(count), "loops": pa.array(loops),
                })

    return rows.mapInArrow(cut, "row bigint, key bigint, content bigint, start bigint, count bigint, loops boolean")


def _partly_repeated(texts: DataFrame, width: int, buckets: int) -> DataFrame:
    """``content, first, last``: runs of windows of a stretch that other stretches have too."""

    def index(_: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for batch in rows:
            known.update(zip(batch.column("content").to_pylist(), batch.column("bytes").to_pylist()))
        found = []
        for content, lengths in zip(known, match_lengths(list(known.values()))):
            edge = np.diff(np.concatenate(([0], lengths[: len(lengths) - width + 1] >= width, [0])).astype(np.int8))
            found += ((content, a, b) for a, b in zip(np.flatnonzero(edge > 0).tolist(), np.flatnonzero(edge < 0).tolist()))
        content, first, last = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_pydict({"content": pa.array(content, pa.int64()), "first": pa.array(first, pa.int64()), "last": pa.array(last, pa.int64())})

    return texts.groupBy(F.pmod("key", F.lit(buckets))).applyInArrow(index, "content bigint, first bigint, last bigint")


def _common_windows(texts: DataFrame, width: int, scratch: Scratch) -> DataFrame:
    """``content, first, last`` like an index gives, from the code of every window."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "bytes", 1 << 18):
                own = piece.column("bytes").to_pylist()
                sizes = np.array([len(b) for b in own])
                counts = sizes - width + 1
                at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                start = at + np.repeat(np.cumsum(sizes) - sizes, counts)
                code = span_codes(np.frombuffer(b"".join(own), np.uint8), start, start + width, False)
                yield pa.RecordBatch.from_pydict({
                    "code": pa.array(code.view(np.int64)), "content": piece.column("content").take(pa.array(np.repeat(np.arange(len(own)), counts))), "at": pa.array(at),
                })

    windows = scratch.stored(texts.mapInArrow(codes, "code bigint, content bigint, at bigint"), "windows")
    place = F.struct("content", "at")
    again = windows.groupBy("code").agg(F.min(place).alias("one"), F.max(place).alias("other")).where("one != other").select("code")
    found = windows.join(again, "code", "left_semi").select("content", "at").distinct()
    run = F.col("at") - F.row_number().over(Window.partitionBy("content").orderBy("at"))  # the same for successive windows
    return found.withColumn("run", run).groupBy("content", "run").agg(F.min("at").alias("first"), (F.max("at") + 1).alias("last")).drop("run")


def _repeated_spans(rows: DataFrame, width: int, together: int, scratch: Scratch) -> DataFrame:
    """``row, spans``: the bytes ``a`` to ``b`` of each row that repeated windows cover, as sorted overlapping spans."""
    stretches = scratch.stored(_stretches(rows.select("row", "text"), width), "stretches")
    contents = scratch.stored(stretches.groupBy("key", "content").agg(F.count("*").alias("copies"), F.max("loops").alias("loops"), F.min(F.struct("row", "start", "count")).alias("one")), "contents")
    shared = scratch.stored(contents.groupBy("key").agg(F.count("*").alias("kinds"), F.max("loops").alias("loops")).where("kinds > 1 or loops").select("key", "kinds"), "keys")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                out = []
                for text, parts in zip(piece.column("text").to_pylist(), piece.column("parts").to_pylist()):
                    data = text.encode()
                    out += ((p["key"], p["content"], data[p["start"] : p["start"] + p["count"] + width - 1]) for p in parts)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.binary()))], names=["key", "content", "bytes"])

    def texts(keys: DataFrame) -> DataFrame:
        wanted = contents.join(keys, "key", "left_semi").select("one.row", F.struct("key", "content", "one.start", "one.count").alias("part"))
        wanted = wanted.groupBy("row").agg(F.collect_list("part").alias("parts"))
        return rows.join(wanted, "row").select("text", "parts").mapInArrow(pick, "key bigint, content bigint, bytes binary")

    common = shared.where(F.col("kinds") > together)
    total = shared.agg(F.sum("kinds")).first()[0] or 0
    buckets = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // max(1, together))
    partly = _partly_repeated(texts(shared.where(F.col("kinds") <= together)), width, buckets)
    if not common.isEmpty():
        partly = partly.union(_common_windows(texts(common), width, scratch))
    repeated = scratch.stored(partly.union(contents.where("copies > 1").select("content", F.lit(0).cast("bigint"), F.col("one.count"))), "repeated")
    return stretches.join(repeated, "content").groupBy("row").agg(F.array_sort(F.collect_set(F.struct((F.col("start") + F.col("first")).alias("a"), (F.col("start") + F.col("last") + width - 1).alias("b")))).alias("spans"))


def remove_repeats(docs: DataFrame, width: int = 200, together: int = 2000) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``doc_id, text``.

    ``kept`` has the UTF-8 bytes left when each byte goes that a string of
    ``width`` bytes covers which also starts elsewhere, in the same text or
    another. Null texts are empty; shorter texts stay whole. Equal rows are
    copies of each other like any other texts. Other columns are ignored.
    About ``together`` different stretches are indexed at one place; where more
    of them have one key, their windows are counted instead.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    with Scratch(docs.sparkSession, "repeats") as scratch:
        spans = stored(_repeated_spans(rows, width, together, scratch), "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                out = []
                for doc_id, text, found in zip(*(piece.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                    data, kept, at, removed, runs = text.encode(), [], 0, 0, 0
                    for span in found or ():
                        a, b = max(span["a"], at), span["b"]
                        runs += span["a"] > at or not runs
                        if b > a:
                            kept.append(data[at:a])
                            removed, at = removed + b - a, b
                    out.append((doc_id, len(data), removed, runs, b"".join([*kept, data[at:]])))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
