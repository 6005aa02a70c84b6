"""Data-quality checks over vault and staging tables, returned as DataFrames.

Every check is an aggregate (counts), so it runs distributed and returns a
handful of rows; a finding is reported, never raised.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.hashing import packed_key


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, list(frames))


def row_count(name: str, df: DataFrame) -> DataFrame:
    """(table_name, row_count, is_issue) where an empty table is an issue."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"),
        "row_count",
        (F.col("row_count") == 0).alias("is_issue"),
    )


def orphan_count(
    check: str, child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
    null_is_orphan: bool = True,
) -> DataFrame:
    """Child rows whose hash key has no parent row (counts by key, then an anti join)."""
    keys = child.select(packed_key(F.col(child_key)).alias("_k"))
    if not null_is_orphan:
        keys = keys.filter(F.col("_k").isNotNull())
    parents = parent.select(packed_key(F.col(parent_key)).alias("_k"))
    missing = keys.groupBy("_k").agg(F.count(F.lit(1)).alias("n")).join(parents, "_k", "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphans")).select(
        F.lit(check).alias("check_name"), "orphans", (F.col("orphans") > 0).alias("is_issue")
    )


def duplicate_keys(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key values occurring more than once, and the rows carrying them."""
    short = [packed_key(F.col(k)).alias(k) if k.endswith("_hk") else F.col(k) for k in keys]
    dup = df.groupBy(*short).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return dup.agg(
        F.count(F.lit(1)).alias("duplicate_keys"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_affected"),
    ).select(
        F.lit(name).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        "duplicate_keys",
        "rows_affected",
    )


@dataclass(frozen=True)
class ColumnRule:
    """One declared column rule: ``not_null``, ``max_length``, ``length`` or ``range``."""

    column: str
    rule: str
    low: int | None = None
    high: int | None = None

    def violated(self) -> Column:
        c = F.col(self.column)
        if self.rule == "not_null":
            return c.isNull()
        if self.rule == "max_length":
            return F.length(c) > self.high
        if self.rule == "length":
            return c.isNotNull() & (F.length(c) != self.high)
        if self.rule == "range":
            return (c < self.low) | (c > self.high)
        raise ValueError(self.rule)

    @property
    def label(self) -> str:
        if self.rule in ("max_length", "length"):
            return f"{self.rule}({self.high})"
        if self.rule == "range":
            return f"range({self.low},{self.high})"
        return self.rule


def column_violations(layer: str, name: str, df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """One row per rule with the number of violating rows; one pass over ``df``."""
    counts = df.agg(
        *[F.count_if(r.violated()).alias(f"_r{i}") for i, r in enumerate(rules)]
    )
    # Turn the one-row aggregate into one row per rule without rescanning.
    rows = F.array(
        *[
            F.struct(
                F.lit(r.column).alias("column_name"),
                F.lit(r.label).alias("rule"),
                F.col(f"_r{i}").alias("violations"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return counts.select(F.explode(rows).alias("_v")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "_v.*"
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return _union(frames)
