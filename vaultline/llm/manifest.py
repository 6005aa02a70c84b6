"""Merkle manifest of a dataset: one root for all rows, and a proof for each.

Digests are appended in order to a frontier of open subtrees. A leaf starts
with an empty witness, and whenever its subtree meets a sibling the witness is
extended by the sibling's digest. Spark appends aligned blocks of a tree side
by side; the roots of the blocks are then appended to a frontier of their own,
and their witnesses extend those of the leaves below.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultline.llm.store import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: Which side of a node its sibling is on, or that it has none.
LEFT, RIGHT, ALONE = b"l", b"r", b"-"


def row_hash(values: list[Column]) -> Column:
    """SHA-256 of a row's values, each with its length before it so that no two rows spell alike."""
    text = [v.cast("string") for v in values]
    spelled = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.unhex(F.sha2(F.concat(*spelled), 256))


def parent(*digests: bytes) -> bytes:
    """SHA-256 of the digests' lower-case hexadecimal text, one after the other."""
    return sha256(b"".join(digests).hex().encode()).digest()


def fold(leaf: bytes, siblings: bytes, turns: str) -> bytes:
    """The root that a leaf and its witness lead to."""
    node, at = leaf, 0
    for turn in turns.encode():
        if turn == ALONE[0]:
            node = parent(node)
            continue
        sibling = siblings[at : at + 32]
        at += 32
        node = parent(sibling, node) if turn == LEFT[0] else parent(node, sibling)
    return node


class Frontier:
    """The open subtrees of a growing tree, largest first, each with the partial witnesses of its leaves."""

    def __init__(self) -> None:
        self._open: list[tuple[int, bytes, list[tuple[bytearray, bytearray]]]] = []

    def append(self, digest: bytes) -> tuple[bytearray, bytearray]:
        """Add a leaf; its witness (siblings, turns) grows as later leaves complete subtrees."""
        witness = (bytearray(), bytearray())
        self._open.append((0, digest, [witness]))
        while len(self._open) > 1 and self._open[-2][0] == self._open[-1][0]:
            self._meet()
        return witness

    def _meet(self) -> None:
        height, right, after = self._open.pop()
        _, left, before = self._open.pop()
        for siblings, turns in before:
            siblings += right
            turns += RIGHT
        for siblings, turns in after:
            siblings += left
            turns += LEFT
        self._open.append((height + 1, parent(left, right), before + after))

    def close(self, height: int = 0) -> bytes:
        """Complete the tree, to ``height`` at least, and return its root."""
        while len(self._open) > 1 or self._open[-1][0] < height:
            if len(self._open) > 1 and self._open[-2][0] == self._open[-1][0]:
                self._meet()
                continue
            level, digest, leaves = self._open.pop()
            for _, turns in leaves:
                turns += ALONE
            self._open.append((level + 1, parent(digest), leaves))
        return self._open[-1][1]


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in their ``tree`` and the ``total`` there. No tree is gathered in one task."""
    keys = ["tree", *order]
    ranked = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    ranked = stored(ranked, "ranked").withColumn("part", F.shiftright("at", 33))
    runs = ranked.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    starts = runs.select(F.col("tree").alias("of"), F.col("part").alias("_part"), (F.col("first") - before).alias("shift"), F.sum("n").over(tree).alias("total"))
    same = F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("_part"))
    return ranked.join(starts, same).withColumn("place", F.col("at") - F.col("shift")).drop("at", "part", "of", "_part", "shift")


def _witnessed(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with ``siblings`` and ``turns`` up to the ``root`` of their ``tree``."""

    def grow(_: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).sort_by("place")
        frontier = Frontier()
        witnesses = [frontier.append(digest) for digest in table["digest"].to_pylist()]
        root = frontier.close(levels if table["total"][0].as_py() > 1 << levels else 0)
        table = table.append_column("siblings", pa.array([bytes(s) for s, _ in witnesses], pa.binary()))
        table = table.append_column("turns", pa.array([t.decode() for _, t in witnesses], pa.string()))
        yield from table.append_column("root", pa.array([root] * len(witnesses), pa.binary())).to_batches()

    schema = StructType([*nodes.schema]).add("siblings", "binary").add("turns", "string").add("root", "binary")
    block = F.shiftright("place", levels)
    rows = stored(nodes.groupBy("tree", block).applyInArrow(grow, schema), "witnesses")
    if (rows.agg(F.max("total")).first()[0] or 0) <= 1 << levels:
        return rows
    size = F.shiftright(F.col("total") + ((1 << levels) - 1), levels)
    blocks = rows.groupBy("tree", block.alias("place")).agg(F.first("root").alias("digest"), F.first(size).alias("total"))
    return _extended(rows.withColumn("block", block), "block", _witnessed(blocks, levels), "place").drop("block")


def _extended(rows: DataFrame, key: str, above: DataFrame, place: str) -> DataFrame:
    """``rows`` with their witnesses continued by those of the nodes ``above`` that they lead to."""
    upper = above.select(F.col("tree").alias("_tree"), F.col(place).alias("_place"), F.struct("siblings", "turns", "root").alias("_up"))
    same = F.col(key).eqNullSafe(F.col("_place")) & (F.lit(True) if key == "tree" else F.col("tree").eqNullSafe(F.col("_tree")))
    joined = rows.join(upper, same).withColumn("siblings", F.concat("siblings", "_up.siblings")).withColumn("turns", F.concat("turns", "_up.turns"))
    return joined.withColumn("root", F.col("_up.root")).drop("_tree", "_place", "_up")


def manifest(docs: DataFrame, shown: dict[str, Column] | None = None, levels: int = 12) -> DataFrame:
    """A proof for every row of ``doc_id, source, lang, n_chars, text``.

    The rows of one ``lang`` are a tree in ascending ``doc_id``, and the roots
    of the languages are the leaves of the tree above them. Columns of the
    result: ``doc_id, leaf, subroot, root`` (digests), ``siblings`` (digests
    from the leaf up), ``turns`` (see ``fold``) and ``shown``: the leaf of the
    row as someone presents it, with the columns that ``shown`` replaces.

    Nulls come first in every order. Rows that share a ``doc_id`` are ordered
    by their leaf, so the root depends on the rows only. An empty table gives
    no rows. Other columns are ignored. A block holds 2 ** ``levels`` leaves.
    """
    values = [F.col(c) for c in FIELDS]
    changed = [(shown or {}).get(c, F.col(c)) for c in FIELDS]
    same = F.lit(True)
    for was, now in zip(values, changed):
        same &= was.eqNullSafe(now)
    leaves = docs.select(F.col("lang").alias("tree"), F.col("doc_id").cast("bigint").alias("doc_id"), row_hash(values).alias("digest"), F.when(~same, row_hash(changed)).alias("other"))
    rows = _witnessed(_placed(stored(leaves, "leaves"), ["doc_id", "digest"]), levels)
    rows = rows.withColumn("subroot", F.col("root"))
    roots = rows.groupBy("tree").agg(F.first("root").alias("digest")).select(F.lit("").alias("tree"), F.col("tree").alias("lang"), "digest")
    above = _witnessed(_placed(roots, ["lang"]), levels)
    proofs = _extended(rows, "tree", above, "lang")
    return proofs.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "siblings", "turns", F.coalesce("other", "digest").alias("shown"))


def folded(proofs: DataFrame) -> DataFrame:
    """``proofs`` with ``folded_root``: where the row as shown and its witness lead."""

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("shown", "siblings", "turns")]
            yield batch.append_column("folded_root", pa.array([fold(*row) for row in zip(*columns)], pa.binary()))

    return proofs.mapInArrow(climb, StructType([*proofs.schema]).add("folded_root", "binary"))
