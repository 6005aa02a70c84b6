"""Near copies by 64-bit SimHash fingerprints, found with a pigeonring filter.

The bits of a fingerprint form a ring of segments. If two fingerprints differ
in at most t bits, some chain of successive segments stays within its share of
them at every length: the first l of m segments differ in at most t * l / m
bits. Shares under one bit mean equal segments, so candidates come from an
equi-join on the equal start of such chains; the rest of the chain prunes them
before all bits are compared.

A start that very many fingerprints share is not joined with itself. Two
fingerprints within two bits of each other have a point in common among those
that are one bit or none away, so they meet at those points: work stays in
proportion to the fingerprints, and no link is lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vaultline.llm.graph import components
from vaultline.llm.store import stored

_SPACE = re.compile(rb"[\x20\x09-\x0D]")

#: Bits in which linked fingerprints may differ. The way for crowded starts holds for two.
DISTANCE = 2


def fingerprint(text: bytes | None, width: int = 3, seed: int = 42, piece: int = 1 << 20) -> int:
    """The SimHash of a text's shingles of ``width`` words, each counted as often as it occurs.

    A text with fewer words has one shingle of all of them; without words the
    result is 0. The text is read in pieces of about ``piece`` bytes.
    """
    text, at, last = (text or b"").lower(), 0, []
    votes, total = np.zeros(64, np.int64), 0
    while at < len(text):
        gap = _SPACE.search(text, at + piece)
        end = gap.start() if gap else len(text)
        words = last + text[at:end].split()
        at = end
        if len(words) < width and (total or at < len(text)):
            last = words
            continue
        runs = zip(*(words[k:] for k in range(width))) if len(words) >= width else [words] if words else []
        codes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(seed)), "<u8")
        votes += np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(codes)
        last = words[len(words) - width + 1 :] if len(words) >= width else words
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def _fingerprints(docs: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py()) for text in batch.column("text").cast(pa.large_binary())], np.uint64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "print": pa.array(prints.view(np.int64))})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sign, "doc_id bigint, print bigint")


def ring(segments: int) -> list[int]:
    """The bit mask of each segment of the ring, as a signed number."""
    cuts = [64 * k // segments for k in range(segments + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def chain_starts(value: Column, segments: int) -> Column:
    """For each place on the ring, the segments from there on that must be equal: ``place, bits``."""
    masks, equal = ring(segments), (segments - 1) // DISTANCE
    starts = []
    for k in range(segments):
        mask = 0
        for j in range(equal):
            mask |= masks[(k + j) % segments]
        starts.append(F.struct(F.lit(k).alias("place"), value.bitwiseAND(F.lit(mask).cast("bigint")).alias("bits")))
    return F.array(*starts)


def within_shares(place: Column, different: Column, segments: int) -> Column:
    """Whether the chain from ``place`` keeps to its share of differing bits at every length."""
    masks, equal = ring(segments), (segments - 1) // DISTANCE
    fits = F.lit(False)
    for k in range(segments):
        chain, mask = place == k, 0
        for length in range(1, segments + 1):
            mask |= masks[(k + length - 1) % segments]
            if length > equal:
                chain &= F.bit_count(different.bitwiseAND(F.lit(mask).cast("bigint"))) <= DISTANCE * length // segments
        fits |= chain
    return fits


def close_fingerprints(prints: DataFrame, segments: int = 5, crowd: int = 32) -> DataFrame:
    """Links ``a, b`` that join all distinct values of ``print`` within two bits of each other.

    The fingerprints of a chain start that more than ``crowd`` share meet at
    the points between them instead.
    """
    starts = prints.select("print", F.explode(chain_starts(F.col("print"), segments)).alias("start")).select("print", "start.*")
    sizes = starts.groupBy("place", "bits").agg(F.count("*").alias("n")).where("n > 1")
    crowded = stored(sizes.where(F.col("n") > crowd).select("place", "bits"), "crowded")
    shared = starts.join(sizes.where(F.col("n") <= crowd), ["place", "bits"], "left_semi")

    other = shared.select("place", "bits", F.col("print").alias("b"))
    different = F.col("print").bitwiseXOR(F.col("b"))
    pairs = shared.join(other, ["place", "bits"]).where("print < b").where(within_shares(F.col("place"), different, segments))
    pairs = pairs.where(F.bit_count(different) <= DISTANCE).select(F.col("print").alias("a"), "b")

    near = F.array(F.col("print"), *(F.col("print").bitwiseXOR(F.lit((1 << k) - ((1 << 64) if k == 63 else 0)).cast("bigint")) for k in range(64)))
    hot = starts.join(crowded, ["place", "bits"], "left_semi").select("print").distinct()
    points = hot.select("print", F.explode(near).alias("point")).groupBy("point").agg(F.collect_set("print").alias("prints")).where("size(prints) > 1")
    joined = points.select(F.array_min("prints").alias("a"), F.explode("prints").alias("b")).where("a != b")
    return pairs.union(joined).distinct()


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``doc_id, text``.

    ``fingerprint`` is 16 lower-case hexadecimal digits. Fingerprints link at
    two or fewer differing bits; ``component_id`` is the smallest ``doc_id``
    that links lead to, itself included. Null texts, empty texts and texts of
    white space have the fingerprint 0, which links like any other. Rows
    without a ``doc_id`` get their group's id, which is null if no row of the
    group has one. Other columns are ignored.
    """
    rows = stored(_fingerprints(docs), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("doc_id")), "prints")
    groups = stored(components(stored(close_fingerprints(prints), "close")), "groups")
    grouped = prints.join(groups, F.col("print") == F.col("node"), "left").select("print", "doc_id", F.coalesce("component", "print").alias("component"))
    named = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id")).join(grouped.select("print", "component"), "component")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return rows.join(named.select("print", "component_id"), "print").select("doc_id", digits.alias("fingerprint"), "component_id")
