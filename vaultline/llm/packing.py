"""Pack token runs of many documents into as few fixed-size sequences as possible.

The plan needs only how many runs have each length, at most one count for each
length up to the sequence size, so it is made at one place for any corpus:

1. The large lengths, in descending order, are cut into groups of equal
   cardinality, and every length is rounded up to its group's largest.
2. Column generation over those few sizes finds the best mix of
   configurations (which sizes share a sequence).
3. Actual lengths take the places of the rounded ones, largest first.
4. What is left goes, largest first, where it fits best.

The plan is a list of spans: the runs of one length ranked ``first`` to
``first + count`` go to successive sequences at the same offset. Spark ranks
the runs and joins them with the spans.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.encode import part_encoder
from vaultline.llm.store import stored
from vaultline.llm.words import slices


class Span(NamedTuple):
    """Runs of ``length`` ranked from ``first`` on, one to each sequence from ``sequence`` on, all at ``place``."""

    length: int
    first: int
    count: int
    sequence: int
    place: int


def best_configurations(sizes: list[int], needs: list[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Configurations (how many of each size) and how often to use each, rounded down.

    Solves the relaxed cutting-stock problem: a simplex whose next column is the
    most valuable filling of one sequence at the current prices.
    """
    n, widths, smallest = len(sizes), np.array(sizes), min(sizes)
    columns = np.diag([capacity // s for s in sizes]).astype(float)
    amounts = np.array(needs, float) / np.diag(columns)
    for _ in range(60 * n):
        prices = np.linalg.solve(columns.T, np.ones(n))
        value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(smallest, capacity + 1):
            fits = widths <= room
            worth = np.where(fits, value[room - widths * fits] + prices, 0)
            i = int(worth.argmax())
            if worth[i] > value[room - 1] + 1e-12:
                value[room], last[room] = worth[i], i
            else:
                value[room] = value[room - 1]
        if value[capacity] < 1 + 1e-7:
            break
        column, room = np.zeros(n), capacity
        while room >= smallest:
            if last[room] < 0:
                room -= 1
            else:
                column[last[room]] += 1
                room -= sizes[last[room]]
        moved = np.linalg.solve(columns, column)
        ratios = np.where(moved > 1e-9, amounts / np.where(moved > 1e-9, moved, 1), np.inf)
        out = int(np.argmin(ratios))
        amounts = np.maximum(amounts - ratios[out] * moved, 0)
        amounts[out], columns[:, out] = ratios[out], column
    return [(tuple(int(round(x)) for x in columns[:, i]), int(amounts[i] + 1e-6)) for i in range(n) if amounts[i] >= 1 - 1e-6]


def plan(counts: dict[int, int], capacity: int, groups: int = 48, large: float = 1 / 3, slack: float = 0.01) -> list[Span]:
    """Spans that place every run once; ``counts`` has how many runs each length has.

    Lengths from ``large`` of the capacity on are grouped. A configuration is
    used only if its rounded sizes leave at most ``slack`` of a sequence free.
    """
    spans: list[Span] = []
    used = dict.fromkeys(counts, 0)
    open_: list[tuple[int, int, int]] = []  # (room left, first sequence, how many), sorted
    sequences = 0

    def take(length: int, count: int, sequence: int, place: int) -> None:
        spans.append(Span(length, used[length], count, sequence, place))
        used[length] += count

    if counts.get(capacity):
        take(capacity, counts[capacity], 0, 0)
        sequences = counts[capacity]

    big = sorted((x for x in counts if capacity * large <= x < capacity), reverse=True)
    total = sum(counts[x] for x in big)
    if total:
        share, sizes, stock = max(1, -(-total // groups)), [], []
        for length in big:
            left = counts[length]
            while left:
                if not stock or sum(n for _, n in stock[-1]) >= share:
                    sizes.append(length)
                    stock.append([])
                n = min(left, share - sum(n for _, n in stock[-1]))
                stock[-1].append((length, n))
                left -= n
        merged: dict[int, list[tuple[int, int]]] = {}
        for size, items in zip(sizes, stock):
            merged.setdefault(size, []).extend(items)
        sizes, stock = list(merged), list(merged.values())
        needs = [sum(n for _, n in items) for items in stock]
        for configuration, times in best_configurations(sizes, needs, capacity):
            if capacity - sum(c * size for c, size in zip(configuration, sizes)) > slack * capacity:
                continue
            times = min([times, *(sum(n for _, n in stock[i]) // c for i, c in enumerate(configuration) if c)])
            if not times:
                continue
            rows = [(sequences, times, 0)]  # (first sequence, how many, filled so far)
            for i, c in enumerate(configuration):
                for _ in range(c):
                    after = []
                    for first, many, filled in rows:
                        while many:
                            length, n = stock[i][0]
                            k = min(n, many)
                            take(length, k, first, filled)
                            after.append((first, k, filled + length))
                            stock[i][0] = (length, n - k)
                            if n == k:
                                stock[i].pop(0)
                            first, many = first + k, many - k
                    rows = after
            sequences += times
            for first, many, filled in rows:
                insort(open_, (capacity - filled, first, many))

    for length in sorted((x for x in counts if used[x] < counts[x]), reverse=True):
        left = counts[length] - used[length]
        while left:
            at = bisect_left(open_, (length, -1, 0))
            if at == len(open_):
                many = -(-left // (capacity // length))
                insort(open_, (capacity, sequences, many))
                sequences += many
                continue
            room, first, many = open_.pop(at)
            each = min(room // length, left)
            full = min(many, left // each)
            for k in range(each):
                take(length, full, first, capacity - room + k * length)
            left -= full * each
            insort(open_, (room - each * length, first, full))
            if many > full:
                insort(open_, (room, first + full, many - full))
    return spans


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """``doc_id, piece, start, length, ids`` for every piece of every document.

    A document is its text's ids and ``end_id``; a null or empty text is that
    id alone. Only documents of over ``size`` ids are cut, into pieces of
    ``size``; the first piece takes what is over. ``ids`` are little-endian
    unsigned 32-bit.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = part_encoder(tokenizer_file), np.uint32(end_id).tobytes()
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                rows: list[tuple] = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = encoder.encode(text) + end
                    n = len(ids) // 4
                    ends = range((n - 1) % size + 1, n + 1, size)
                    starts = [0, *ends[:-1]]
                    rows += ((doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(starts, ends)))
                doc, piece, start, length, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def pack(runs: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Rows are ranked within their task first, so that a length that a third of
    all rows have is never gathered. Other columns are carried along.
    """
    spark = runs.sparkSession
    runs = stored(runs.withColumn("_task", F.spark_partition_id()), "runs")
    counts = runs.groupBy("_task", "length").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_task", "length", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    spans = spark.createDataFrame(plan(by_length, capacity), "length bigint, _first bigint, _count bigint, _sequence bigint, _place bigint")
    nth = F.row_number().over(Window.partitionBy("_task", "length").orderBy(F.lit(0))) - 1
    ranked = runs.withColumn("_nth", nth).join(offsets, ["_task", "length"]).withColumn("_rank", F.col("_before") + F.col("_nth"))
    # The spans number a few for each length and configuration, whatever the corpus.
    placed = ranked.join(F.broadcast(spans), "length").where("_rank >= _first and _rank < _first + _count")
    return placed.select(
        *(c for c in runs.columns if c != "_task"),
        (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"),
        F.col("_place").alias("offset"),
    )
