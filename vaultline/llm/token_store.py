"""Token files with random access: directly addressable codes in Parquet.

Each id is cut into 8-bit chunks. Level 0 holds the lowest chunk of every id
and a bitmap that tells which ids go on; level 1 holds the next chunk of those,
and so on. A rank directory counts the bitmap's ones before every 512th place,
so the chunks of any one id are found without decoding its neighbours.

A file row is one segment: whole documents, about a million ids, and the codes
of all levels. Files follow the order of the document ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.llm.encode import part_encoder
from vaultline.llm.words import slices

_BLOCK = 512
_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
_SEGMENT = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("levels", pa.list_(_LEVEL)),
])
SEGMENT_TYPE = (
    "part int, segment int, before bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "levels array<struct<chunks: binary, more: binary, ranks: binary>>"
)


def to_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The chunk levels of unsigned 32-bit ids, lowest chunk first."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        above = rest >> 8
        more = above > 0
        counts = np.add.reduceat(more, np.arange(0, len(more), _BLOCK), dtype=np.uint32) if len(more) else np.zeros(0, np.uint32)
        ranks = np.cumsum(counts, dtype=np.uint32) - counts
        levels.append({
            "chunks": (rest & 0xFF).astype(np.uint8).tobytes(),
            "more": np.packbits(more, bitorder="little").tobytes(),
            "ranks": ranks.tobytes(),
        })
        rest = above[more]
        if not len(rest):
            return levels


def from_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        if len(ids):
            more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little").view(bool)
            chunks[more] |= ids << 8
        ids = chunks
    return ids


def ids_at(levels: list[dict[str, bytes]], places: np.ndarray) -> np.ndarray:
    """The ids at some places of a segment, touching only their own chunks and one bitmap block a level."""
    ids, at, who = np.zeros(len(places), np.uint32), np.asarray(places, np.int64), np.arange(len(places))
    for k, level in enumerate(levels):
        ids[who] |= np.frombuffer(level["chunks"], np.uint8)[at].astype(np.uint32) << np.uint32(8 * k)
        more = np.frombuffer(level["more"], np.uint8)
        on = (more[at >> 3] >> (at & 7)) & 1 > 0
        at, who = at[on], who[on]
        if not len(at):
            break
        block, nth = at // _BLOCK, at % _BLOCK
        span = block[:, None] * (_BLOCK // 8) + np.arange(_BLOCK // 8)
        held = np.where(span < len(more), more[np.minimum(span, len(more) - 1)], 0)
        bits = np.unpackbits(held.astype(np.uint8), axis=1, bitorder="little")
        below = (bits * (np.arange(_BLOCK) < nth[:, None])).sum(1, dtype=np.int64)
        at = np.frombuffer(level["ranks"], np.uint32)[block].astype(np.int64) + below
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, segment_tokens: int = 1 << 20) -> None:
    """Encode ``doc_id, text`` and write the ids in ascending ``doc_id`` order.

    Every document ends with ``end_id``; a null or empty text is that id
    alone. Rows without a ``doc_id`` come first; rows that share one stay
    separate documents, next to each other. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = part_encoder(tokenizer_file), np.uint32(end_id).tobytes()
        part, segment, before = TaskContext.get().partitionId(), 0, 0
        doc_ids, held, size = [], [], 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), np.uint32)
            return pa.RecordBatch.from_pylist([{
                "part": part, "segment": segment, "before": before, "n_tokens": len(ids), "doc_ids": doc_ids,
                "lengths": [len(x) // 4 for x in held], "levels": to_levels(ids),
            }], schema=_SEGMENT)

        for batch in batches:
            for piece in slices(batch, "text"):
                for doc_id, text in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist()):
                    doc_ids.append(doc_id)
                    held.append(encoder.encode(text) + end)
                    size += len(held[-1]) // 4
                    if size >= segment_tokens:
                        yield close()
                        segment, before = segment + 1, before + size
                        doc_ids, held, size = [], [], 0
        if doc_ids:
            yield close()

    rows = docs.select(F.col("doc_id").cast("bigint"), "text", F.monotonically_increasing_id().alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.select("doc_id", "text").mapInArrow(encode, SEGMENT_TYPE).write.parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a token store, each with ``start``: the ids in all segments before it."""
    segments = spark.read.schema(SEGMENT_TYPE).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))
    # One row for each written file, whatever its size.
    return segments.join(F.broadcast(starts), "part").withColumn("start", F.col("part_start") + F.col("before")).drop("part_start")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every stored document; ids are little-endian unsigned 32-bit."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = batch.slice(row, 1).to_pylist()[0]
                ids = from_levels(own["levels"]).astype("<u4").tobytes()
                ends = np.cumsum([0, *own["lengths"]])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(own["doc_ids"], pa.int64()),
                    "start": pa.array(ends[:-1] + own["start"], pa.int64()),
                    "n_tokens": pa.array(own["lengths"], pa.int64()),
                    "ids": pa.array([ids[4 * a : 4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary()),
                })

    segments = read_segments(spark, path).select("start", "doc_ids", "lengths", "levels")
    return segments.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def read_tokens(spark: SparkSession, path: str, positions: DataFrame) -> DataFrame:
    """``position, id`` for every distinct ``position`` (place in the whole store) that exists.

    Each segment is read once with the places asked of it, at most its size.
    """
    segments = read_segments(spark, path)
    spans = segments.select("part", "segment", "start", (F.col("start") + F.col("n_tokens")).alias("stop"))
    grain = 1 << 20
    spans = spans.withColumn("cell", F.explode(F.sequence(F.floor(F.col("start") / grain), F.floor((F.col("stop") - 1) / grain))))
    wanted = positions.select("position").distinct().withColumn("cell", F.floor(F.col("position") / grain))
    asked = (
        wanted.join(spans, "cell").where("position >= start and position < stop")
        .groupBy("part", "segment").agg(F.collect_list("position").alias("positions"))
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = batch.slice(row, 1).to_pylist()[0]
                places = np.array(own["positions"], np.int64)
                yield pa.RecordBatch.from_pydict({"position": pa.array(places), "id": pa.array(ids_at(own["levels"], places - own["start"]).astype(np.int64))})

    joined = segments.join(asked, ["part", "segment"]).select("start", "levels", "positions")
    return joined.mapInArrow(look_up, "position bigint, id bigint")
