"""Staging: type a delivered feed and set aside rows that fail their rules.

Staging is a single narrow projection over the raw rows (no shuffle): each
cell is parsed by its column's rule, the first failing column (in feed order)
decides whether and why a row is rejected, and accepted rows are stamped with
their load time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions import cells
from vaultline.sources.feeds import (
    ALL_COLUMNS,
    PROVENANCE,
    Feed,
    FeedColumn,
    delivery_date,
    file_stem,
    load_time,
)

REJECT = "_reject"
REJECT_TYPE = "struct<column_name: string, reason: string, raw_value: string>"

_INT_TYPES = {"int": "int", "bigint": "bigint", "smallint": "smallint"}


def parse_cell(col: FeedColumn, raw: Column) -> Column:
    """The typed value of one cell under its column's rule (NULL if it fails)."""
    if col.kind in _INT_TYPES:
        return cells.parse_integer(raw, _INT_TYPES[col.kind])
    if col.kind == "timestamp":
        return cells.parse_iso_timestamp(raw)
    if col.kind == "date":
        return cells.parse_iso_date(raw)
    if col.kind == "dmy_date":
        return cells.parse_dmy_date(raw)
    if col.kind == "decimal2":
        return cells.parse_decimal2(raw)
    return cells.present(raw)


def typed_with_verdict(raw: DataFrame, feed: Feed, keys: Sequence[str] = PROVENANCE) -> DataFrame:
    """Raw rows with typed columns and a ``_reject`` struct; rows of files also get their ``load_ts``.

    ``keys`` are the columns that say where a row came from; they are kept.
    ``_reject`` is NULL for an accepted row, else the first failing column,
    the reason (``missing`` or ``unparseable``) and the delivered text.
    Columns that accept any text are not judged. Cells are parsed in one
    projection and judged in the next; the optimizer keeps the two apart rather
    than parse a cell twice.
    """
    parsed = raw.select(
        *keys,
        *[F.col(c.name).alias(_raw(c)) for c in feed.columns if c.can_fail],
        *[parse_cell(c, F.col(c.name)).alias(c.name) for c in feed.columns],
    )
    checks = [F.lit(None).cast(REJECT_TYPE)]
    for c in feed.columns:
        if not c.can_fail:
            continue
        src = F.col(_raw(c))
        reason = cells.verdict(src, F.col(c.name), c.required, c.lenient)
        checks.append(
            F.when(
                reason.isNotNull(),
                F.struct(
                    F.lit(c.name).alias("column_name"),
                    reason.alias("reason"),
                    src.alias("raw_value"),
                ),
            )
        )
    stamp = [load_time(delivery_date(F.col("src_file"))).alias("load_ts")] if "src_file" in keys else []
    return parsed.select(*keys, *feed.names, *stamp, F.coalesce(*checks).alias(REJECT))


def _raw(c: FeedColumn) -> str:
    return f"_raw_{c.name}"


def _judged(raw: DataFrame, feed: Feed, accepted: bool) -> DataFrame:
    """Accepted or rejected typed rows, each cell parsed once.

    The filter refers to the task id, which the optimizer cannot move, so it
    stays above the parsing projection instead of being pushed below it and
    repeating the parse in the filter.
    """
    typed = typed_with_verdict(raw, feed).withColumn("_task", F.spark_partition_id())
    verdict = F.col(REJECT).isNull() if accepted else F.col(REJECT).isNotNull()
    return typed.filter(verdict & (F.col("_task") >= 0)).drop("_task")


def staged_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Accepted rows in the staging shape (provenance, typed columns, load_ts)."""
    return _judged(raw, feed, accepted=True).select(*PROVENANCE, *feed.names, "load_ts")


def rejected_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Rejected rows: provenance, feed stem, first failing column, reason, raw text."""
    return (
        _judged(raw, feed, accepted=False)
        .select(
            *PROVENANCE,
            file_stem(F.col("src_file")).alias("feed"),
            F.col(f"{REJECT}.column_name").alias("column_name"),
            F.col(f"{REJECT}.reason").alias("reason"),
            F.col(f"{REJECT}.raw_value").alias("raw_value"),
        )
    )


def cleansed_rows(staged: DataFrame, feed: Feed) -> DataFrame:
    """Staged rows that have every column the vault needs; values unchanged."""
    keep = F.lit(True)
    for name in feed.cleanse_required:
        keep = keep & F.col(name).isNotNull()
    return staged.filter(keep)


def side_by_side(staged: dict[str, DataFrame], keys: Sequence[str], *after: str) -> DataFrame:
    """Staged rows of several feeds in one table: ``keys``, ``feed`` (the file stem), every business column, ``after``.

    Columns that a feed lacks are NULL.
    """
    tagged = [rows.withColumn("feed", F.lit(stem)) for stem, rows in staged.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged).select(*keys, "feed", *ALL_COLUMNS, *after)
