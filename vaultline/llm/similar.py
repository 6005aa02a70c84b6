"""Jaccard join of documents by parity sketches.

If two sets have a Jaccard similarity of t or more, at most
(1 - t) / (1 + t) * (|A| + |B|) elements are in only one of them. Each set is
dealt by hash over the blocks of a sketch, and a block is the XOR of its
elements' hashes: every block that differs holds at least one element that
only one set has. Sets of one size band use as many blocks as leave some block
equal in both, so a join on equal blocks meets similar pairs, with a chance of a
miss under 1e-12 (see ``block_count``). A few elements can all fall into one
block and leave no other to meet in, so small sets also meet in each single
element. A second sketch of single parity bits then bounds the difference from below, and pairs
that pass are compared exactly.

Sets that are equal are one node from the start. Within a block that many sets
share, pairs are not spelled out: every set is compared with a few drawn at
random, another few for each class of blocks, and sets whose group has not come
together afterwards are compared across the gaps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.graph import components
from vaultline.llm.store import stored
from vaultline.llm.words import mix, shingle_sets, slices

_TINY = 64
_CLASSES = 4
#: Sets of up to this many elements have a key for each element, too.
_SINGLES = 16
#: Open blocks that a set carries along, and the number that stands for no block.
_LOWEST, _NONE = 8, np.iinfo(np.int64).max


def set_code(codes: np.ndarray) -> int:
    """One signed 64-bit name for a set of codes; 0 for the empty set."""
    if not len(codes):
        return 0
    parts = np.array([codes.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(codes)), len(codes)], np.uint64)
    return int(mix((mix(parts) * np.array([3, 5, 7], np.uint64)).sum(keepdims=True, dtype=np.uint64)).view(np.int64)[0])


def parity_bits(codes: np.ndarray) -> bytes:
    """A bit for each of two to four times as many places as elements: the parity of the elements there."""
    size = 64 << max(0, math.ceil(math.log2(max(1, len(codes)) / 32)))
    return np.packbits(np.bincount((codes & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1, bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of how many elements only one of two sets has: the Hamming distance of their parity bits."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    while len(x) > len(y):  # halves of a longer sketch add up to the shorter one
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def most_difference(sizes: int, percent: int) -> int:
    """The most elements in only one of two similar sets, by the sum of their sizes."""
    return sizes * (100 - percent) // (100 + percent)


def block_count(band: int, percent: int) -> int:
    """Blocks for sets of fewer than 2 ** band elements.

    With one block more than elements can differ, one is always equal. Fewer
    blocks do when elements fall at random: the count is the smallest that
    leaves no block equal with a probability under 1e-12.
    """
    worst = most_difference(2 * ((1 << band) - 1), percent)
    if worst < _TINY:
        return max(_TINY, worst + 1)
    blocks = _TINY
    while blocks <= worst and blocks * math.log1p(-math.exp(-worst / blocks)) > math.log(1e-12):
        blocks += max(1, blocks // 50)
    return min(blocks, worst + 1)


def block_keys(codes: np.ndarray, percent: int) -> np.ndarray:
    """A key for each filled block of a set, in each size band where a similar set can be the larger one.

    Small sets also have a key for each element.
    """
    n = len(codes)
    spread, out = mix(codes ^ np.uint64(0x5851F42D4C957F2D)), []
    for band in sorted({n.bit_length(), (100 * n // percent).bit_length()}):
        blocks = block_count(band, percent)
        place = (codes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)  # rises with the sorted codes
        heads = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        out.append(mix(np.bitwise_xor.reduceat(spread, heads) ^ mix(place[heads] + np.uint64(band << 40))))
    if n <= _SINGLES:
        out.append(mix(spread))
    return np.concatenate(out)


def drawn_pairs(keys: np.ndarray, ids: np.ndarray, draws: int = 2) -> np.ndarray:
    """Distinct pairs of different ids that share a key: each id with ``draws`` ids drawn for that key."""
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    same = keys[1:] == keys[:-1]
    shared = np.concatenate((same, [False])) | np.concatenate(([False], same))
    keys, ids = keys[shared], ids[shared]
    if not len(keys):
        return np.zeros((0, 2), np.int64)
    heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    size = np.diff(np.append(heads, len(keys)))
    pairs = []
    for k in range(draws):
        # Blocks of one class draw alike, so near copies that share many blocks meet the same few sets in all of them.
        dice = mix(ids.view(np.uint64) ^ mix(keys % np.uint64(_CLASSES) + np.uint64(k * _CLASSES)))
        low = np.repeat(np.minimum.reduceat(dice, heads), size)
        at = np.flatnonzero(dice == low)
        group = np.repeat(np.arange(len(heads)), size)
        chosen = np.zeros(len(heads), np.int64)
        chosen[group[at]] = ids[at]
        other = chosen[group]
        pairs.append(np.column_stack([np.minimum(ids, other), np.maximum(ids, other)])[ids != other])
    found = np.concatenate(pairs)
    found = found[np.lexsort((found[:, 1], found[:, 0]))]
    return found[np.concatenate(([True], (found[1:] != found[:-1]).any(1)))] if len(found) else found


def _folded(bits: list[bytes]) -> np.ndarray:
    """Parity bits of several sets at the shortest one's length, a row each."""
    width = min(map(len, bits)) // 8
    return np.array([np.bitwise_xor.reduce(np.frombuffer(b, np.uint64).reshape(-1, width), axis=0) for b in bits])


def _signatures(docs: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", 1 << 20):
                sets = shingle_sets(piece.column("text"))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": piece.column("doc_id"), "n": pa.array([len(s) for s in sets], pa.int64()),
                    "set_id": pa.array([set_code(s) for s in sets], pa.int64()), "bits": pa.array([parity_bits(s) if len(s) else None for s in sets], pa.binary()),
                })

    return docs.mapInArrow(sign, "doc_id bigint, n bigint, set_id bigint, bits binary")


def _meetings(docs: DataFrame, buckets: int, percent: int) -> DataFrame:
    """``a, b`` for drawn pairs of sets with an equal block, and ``key, a`` for each set in a shared block."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, size, seen = [], [], 0, set()

        def flush() -> pa.RecordBatch:
            key, own = np.concatenate(keys), np.concatenate(ids)
            order = np.argsort(key)
            key, own = key[order], own[order]
            place = ((key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            cuts = np.searchsorted(place, np.arange(buckets + 1))
            full = np.flatnonzero(np.diff(cuts))
            return pa.RecordBatch.from_pydict({
                "bucket": pa.array(full, pa.int32()),
                "keys": pa.array([key[cuts[k] : cuts[k + 1]].tobytes() for k in full], pa.binary()),
                "ids": pa.array([own[cuts[k] : cuts[k + 1]].tobytes() for k in full], pa.binary()),
            })

        for batch in batches:
            for piece in slices(batch, "text", 1 << 20):
                for codes in shingle_sets(piece.column("text")):
                    own = set_code(codes)
                    if len(codes) and own not in seen:
                        seen.add(own)
                        keys.append(block_keys(codes, percent))
                        ids.append(np.full(len(keys[-1]), own, np.int64))
                        size += len(ids[-1])
                if size > 1 << 19:
                    yield flush()
                    keys, ids, size = [], [], 0
        if size:
            yield flush()

    def meet(_: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids = [], []
        for batch in rows:
            keys += [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("keys")]
            ids += [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column("ids")]
        key, own = np.concatenate(keys), np.concatenate(ids)
        order = np.lexsort((own, key))
        key, own = key[order], own[order]
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (own[1:] != own[:-1])))  # tasks can repeat a set
        key, own = key[new], own[new]
        pairs = drawn_pairs(key, own)
        same = key[1:] == key[:-1]
        shared = np.concatenate((same, [False])) | np.concatenate(([False], same))
        nothing = pa.nulls(len(pairs), pa.int64())
        yield pa.RecordBatch.from_pydict({"key": nothing, "a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})
        yield pa.RecordBatch.from_pydict({"key": pa.array(key[shared].view(np.int64)), "a": pa.array(own[shared]), "b": pa.nulls(int(shared.sum()), pa.int64())})

    emitted = docs.select("text").mapInArrow(emit, "bucket int, keys binary, ids binary")
    return emitted.groupBy("bucket").applyInArrow(meet, "key bigint, a bigint, b bigint")


def _close(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that sizes and parity bits allow, with ``far``: their least difference for each element."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
            fit = np.flatnonzero(100 * np.minimum(n, m) >= percent * np.maximum(n, m))
            left, right = batch.column("bits_a"), batch.column("bits_b")
            far = np.array([least_difference(left[i].as_py(), right[i].as_py()) for i in fit.tolist()], np.int64)
            good = far <= most_difference(n[fit] + m[fit], percent)
            fit, far = fit[good], far[good]
            own = batch.take(pa.array(fit))
            yield pa.RecordBatch.from_pydict({"a": own.column("a"), "b": own.column("b"), "far": pa.array(far / (n[fit] + m[fit]), pa.float64())})

    side = lambda x: sets.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", "bits_a", "bits_b").mapInArrow(test, "a bigint, b bigint, far double")


def _lone_elements(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``set_id, lone``: how many elements of each of ``sets`` no other of them has, where there are any."""

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", 1 << 20):
                own = shingle_sets(piece.column("text"))
                names = np.repeat(np.array([set_code(s) for s in own], np.int64), [len(s) for s in own])
                yield pa.RecordBatch.from_pydict({"set_id": pa.array(names), "code": pa.array(np.concatenate(own).view(np.int64))})

    texts = docs.join(sets.select(F.col("doc_id").alias("_doc")).distinct(), F.col("doc_id").eqNullSafe(F.col("_doc")), "left_semi").select("text")
    holders = texts.mapInArrow(elements, "set_id bigint, code bigint").groupBy("code").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
    return holders.where("set_id = last").groupBy("set_id").agg(F.count("*").alias("lone"))


def _links(pairs: DataFrame, docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are similar enough."""

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", 1 << 20):
                own = shingle_sets(piece.column("text"))
                yield pa.RecordBatch.from_pydict({"set_id": pa.array([set_code(s) for s in own], pa.int64()), "codes": pa.array([s.tobytes() for s in own], pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                both = len(x) + len(y) - len(np.unique(np.concatenate((x, y))))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    nodes = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    wanted = nodes.join(sets.select("set_id", F.col("doc_id").alias("_doc")), "set_id").select("_doc").distinct()
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_doc")), "left_semi").select("text")
    found = stored(texts.mapInArrow(elements, "set_id bigint, codes binary").join(nodes, "set_id", "left_semi").dropDuplicates(["set_id"]), "elements")
    side = lambda x, name: found.select(F.col("set_id").alias(x), F.col("codes").alias(name))
    return pairs.select("a", "b").join(side("a", "left"), "a").join(side("b", "right"), "b").select("a", "b", "left", "right").mapInArrow(compare, "a bigint, b bigint")


def _across(members: DataFrame, groups: DataFrame, docs: DataFrame, sets: DataFrame, buckets: int, percent: int, chunk: int = 20_000) -> DataFrame:
    """Possible pairs ``a, b`` of sets that share a block but are in different groups so far.

    Within a block, the sets outside its largest group are compared with all
    others. Large blocks are split into chunks that each see those few. Many
    variants of one text share most blocks without being similar to each other;
    what only one of them has tells them apart, as all of it adds to a pair's
    difference. A pair that shares many blocks is given by one of them only:
    the first among the few lowest open blocks that each set carries along.
    """

    def compare(_: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(rows)).sort_by("key")
        key, a, group, n, lone = (table[c].to_numpy() for c in ("key", "a", "component", "n", "lone"))
        few, bits = table["few"].to_numpy(), table["bits"].to_pylist()
        low = pc.list_flatten(table["low"]).to_numpy().reshape(-1, _LOWEST)
        heads = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        found = set()
        for lo, hi in zip(heads.tolist(), [*heads[1:].tolist(), len(key)]):
            sketch, size, own, single, blocks = _folded(bits[lo:hi]), n[lo:hi], a[lo:hi], lone[lo:hi], low[lo:hi]
            for i in np.flatnonzero(few[lo:hi]).tolist():
                fit = (group[lo:hi] != group[lo + i]) & (100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i]))
                at = np.flatnonzero(fit & (single + single[i] <= most_difference(size + size[i], percent)))
                near = at[np.bitwise_count(sketch[at] ^ sketch[i]).sum(1) <= most_difference(size[at] + size[i], percent)]
                both = np.where(np.isin(blocks[near], blocks[i]), blocks[near], _NONE).min(1)
                near = near[(both == key[lo]) | (both == _NONE)]
                found.update((min(x, own[i]), max(x, own[i])) for x in own[near])
        yield pa.RecordBatch.from_pydict({"a": pa.array([int(x) for x, _ in found], pa.int64()), "b": pa.array([int(x) for _, x in found], pa.int64())})

    labelled = members.join(groups, F.col("a") == F.col("node"), "left").select("key", "a", F.coalesce("component", "a").alias("component"))
    parts = labelled.groupBy("key", "component").agg(F.count("*").alias("size")).groupBy("key")
    open_ = parts.agg(F.max_by("component", "size").alias("main"), F.count("*").alias("parts"), F.sum("size").alias("size")).where("parts > 1")
    chunks = F.ceil(F.col("size") / chunk).cast("int")
    rows = stored(labelled.join(open_, "key").withColumn("few", F.col("component") != F.col("main")), "open")
    keys = F.array_sort(F.collect_set("key"))
    lowest = rows.groupBy(F.col("a").alias("set_id")).agg(keys.alias("_keys")).select(
        "set_id", F.array(*(F.get("_keys", F.least(F.lit(k), F.size("_keys") - 1)) for k in range(_LOWEST))).alias("low")
    )
    met = stored(sets.join(lowest, "set_id"), "met")
    met = met.join(_lone_elements(docs, met), "set_id", "left").select(F.col("set_id").alias("a"), "n", "bits", "low", F.coalesce("lone", F.lit(0)).alias("lone"))
    copies = F.when(F.col("few"), F.sequence(F.lit(0), chunks - 1)).otherwise(F.array(F.pmod(F.xxhash64("a"), chunks).cast("int")))
    rows = rows.select("key", "a", "component", "few", F.explode(copies).alias("chunk")).join(met, "a")
    return rows.groupBy(F.pmod("key", F.lit(4 * buckets)), "chunk").applyInArrow(compare, "a bigint, b bigint")


def similar_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``doc_id, text``.

    Documents link when their sets of 5-word shingles have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest
    ``doc_id`` that links lead to, itself included. Null and empty texts link
    with nothing. Rows without a ``doc_id`` take part and get their group's id,
    which is null if no row of the group has one. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    rows = stored(_signatures(docs), "signatures")
    sets = rows.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bits").alias("bits"))
    sets = stored(sets, "sets")
    elements = sets.agg(F.sum("n")).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), elements // (1 << 20))

    meetings = stored(_meetings(docs, buckets, percent), "meetings")
    close = stored(_close(meetings.where("key is null").select("a", "b").distinct(), sets, percent), "close")
    ends = close.union(close.select("b", "a", "far"))
    best = ends.groupBy("a").agg(F.min_by("b", F.struct("far", "b")).alias("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    first = stored(_links(stored(best.distinct(), "best"), docs, sets, percent), "links")
    groups = stored(components(first), "groups")

    label = lambda x: groups.select(F.col("node").alias(x), F.col("component").alias(f"in_{x}"))
    apart = close.join(label("a"), "a", "left").join(label("b"), "b", "left").where("not (in_a <=> in_b) or in_a is null").select("a", "b")
    more = stored(_links(stored(apart, "apart"), docs, sets, percent), "links")
    groups = stored(components(first.union(more)), "groups")
    gaps = stored(_across(meetings.where("key is not null").select("key", "a"), groups, docs, sets, buckets, percent).distinct(), "gaps")
    last = _links(gaps, docs, sets, percent)
    groups = components(first.union(more).union(last))

    grouped = sets.join(groups, F.col("set_id") == F.col("node"), "left").select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    named = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id")).join(grouped.select("set_id", "component"), "component").select("set_id", "component_id")
    return rows.join(named, "set_id", "left").select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
