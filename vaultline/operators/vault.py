"""Generic Data Vault operators over DataFrames.

Each operator comes in two forms that give the same tables:

* a **bulk** form that takes the cleansed rows of many loads at once (each row
  stamped with its ``load_ts``) and returns the table as it stands after
  replaying those loads in order. It is a closed form of the replay, computed
  with one aggregation or window per table instead of one job per load, which
  is what a backfill over months of deliveries needs;
* an **incremental** form that takes the stored table and one load's rows and
  returns what that load adds (and, for history-keeping satellites, the rows it
  closes).

Business keys are grouped *before* hashing, so MD5 runs once per distinct key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.hashing import hash_diff, hash_key

# The end of an open version ("ghost date").
GHOST = dt.datetime(9999, 12, 31, 0, 0, 0)


def moment(at: dt.datetime) -> Column:
    """A wall-clock time as a column; passed as text, so the host's time zone has no part in it."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
RECORD_SOURCE = "cdl_ceh"


def ghost() -> Column:
    return moment(GHOST)


def _nothing() -> tuple:
    return ()


# Column expressions are built when a plan is built, not when a spec is
# declared, so specs can be module constants without an active session.
Parts = Callable[[], Sequence[Column]]
Named = Callable[[], Sequence[tuple[str, Column]]]


# ---------------------------------------------------------------------------
# Hubs and links: insert-only, a key keeps the load that first saw it.
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class KeyedTable:
    """An insert-only hub or link.

    ``business`` are the columns that identify a row; ``hk`` is the name of the
    hash key computed from ``key_parts`` (text expressions over ``business``);
    ``derived`` are extra named expressions over ``business`` (hub keys of a
    link, constants).
    """

    name: str
    hk: str
    business: tuple[str, ...]
    key_parts: Parts
    derived: Named = _nothing
    output: tuple[str, ...] = ()
    # Business columns kept after ``output`` for joins downstream.
    carry: tuple[str, ...] = ()

    def finish(self, rows: DataFrame) -> DataFrame:
        """Add the hash key, derived columns and record source; order columns."""
        out = rows.select(
            hash_key(*self.key_parts()).alias(self.hk),
            *self.business,
            *[expr.alias(n) for n, expr in self.derived()],
            "load_dts",
            F.lit(RECORD_SOURCE).alias("record_source"),
        )
        return out.select(*self.output, *self.carry) if self.output else out


def keyed_history(spec: KeyedTable, incoming: DataFrame) -> DataFrame:
    """Bulk form: one row per distinct business key with its first load time.

    ``incoming`` holds the business columns and ``load_ts``; rows with a NULL
    business column are skipped (their key would be NULL).
    """
    not_null = F.lit(True)
    for c in spec.business:
        not_null = not_null & F.col(c).isNotNull()
    firsts = (
        incoming.filter(not_null)
        .groupBy(*spec.business)
        .agg(F.min("load_ts").alias("load_dts"))
    )
    return spec.finish(firsts)


def keyed_new_rows(
    spec: KeyedTable, incoming: DataFrame, existing: DataFrame, load_ts: dt.datetime
) -> DataFrame:
    """Incremental form: keys of this load not yet stored, stamped ``load_ts``.

    Repeats inside the load collapse; keys already stored are skipped, so
    running the same load twice adds nothing.
    """
    not_null = F.lit(True)
    for c in spec.business:
        not_null = not_null & F.col(c).isNotNull()
    fresh = (
        incoming.filter(not_null)
        .select(*spec.business)
        .distinct()
        .withColumn("load_dts", moment(load_ts))
    )
    return spec.finish(fresh).join(existing.select(spec.hk), spec.hk, "left_anti")


# ---------------------------------------------------------------------------
# History-keeping satellites (type-2 slowly changing dimension).
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class HistorySatellite:
    """A satellite that keeps every version of a hub's attributes.

    ``key`` is the business key column; ``hk`` its hash key name;
    ``attributes`` the compared columns; ``diff_parts`` their hashed texts;
    ``on_insert`` extra columns fixed when a version is inserted, as
    expressions over the attributes and ``load_dts``.
    """

    name: str
    key: str
    hk: str
    attributes: tuple[str, ...]
    diff_parts: Parts
    on_insert: Named = _nothing
    output: tuple[str, ...] = ()


def per_load_versions(sat: HistorySatellite, incoming: DataFrame) -> DataFrame:
    """One candidate row per (key, load): exact repeats collapse.

    ``conflict`` is true when a key has differing rows in one load; such a key
    is skipped in that load.
    """
    attrs = F.struct(*sat.attributes)
    return (
        incoming.filter(F.col(sat.key).isNotNull())
        .groupBy(sat.key, "load_ts")
        .agg(
            F.count_distinct(attrs).alias("_variants"),
            F.min(attrs).alias("_attrs"),
        )
        .select(
            sat.key,
            "load_ts",
            (F.col("_variants") > 1).alias("conflict"),
            *[F.col(f"_attrs.{a}").alias(a) for a in sat.attributes],
        )
    )


def _finish_versions(sat: HistorySatellite, versions: DataFrame) -> DataFrame:
    out = versions.select(
        hash_key(F.col(sat.key).cast("string")).alias(sat.hk),
        sat.key,
        "load_dts",
        "load_end_dts",
        *sat.attributes,
        *[expr.alias(n) for n, expr in sat.on_insert()],
        "hash_diff",
        F.lit(RECORD_SOURCE).alias("record_source"),
    )
    return out.select(*sat.output) if sat.output else out


def scd2_history(sat: HistorySatellite, incoming: DataFrame) -> DataFrame:
    """Bulk form: every version after replaying all loads in ``incoming``.

    Over the loads where a key is present (and not in conflict), a version
    starts wherever the hash differs from the previous one; it ends at the
    next version's start, or is open (ghost date). Absent keys stay open.
    The rows are clustered by key once; the per-load collapse and the window
    reuse that partitioning, so the whole history costs one shuffle.
    """
    by_key = Window.partitionBy(sat.key).orderBy("load_dts")
    candidates = per_load_versions(sat, incoming.repartition(sat.key)).filter(
        ~F.col("conflict")
    )
    hashed = candidates.select(
        sat.key,
        F.col("load_ts").alias("load_dts"),
        *sat.attributes,
        hash_diff(*sat.diff_parts()).alias("hash_diff"),
    )
    starts = hashed.withColumn("_prev", F.lag("hash_diff").over(by_key)).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("hash_diff"))
    )
    versions = starts.withColumn(
        "load_end_dts", F.coalesce(F.lead("load_dts").over(by_key), ghost())
    )
    return _finish_versions(sat, versions)


def scd2_skipped(sat: HistorySatellite, incoming: DataFrame) -> DataFrame:
    """Keys left out of a load because its rows for them differ: (key, load_ts)."""
    return per_load_versions(sat, incoming).filter(F.col("conflict")).select(sat.key, "load_ts")


@dataclass
class MergeResult:
    """What one SCD2 load does: rows it closes and inserts, keys it skips."""

    closed: DataFrame
    inserted: DataFrame
    skipped: DataFrame


def scd2_merge(
    sat: HistorySatellite, open_rows: DataFrame, incoming: DataFrame, load_ts: dt.datetime
) -> MergeResult:
    """Incremental form: compare one load with the open versions.

    No open version: insert. Same hash: nothing. Different hash: close the open
    version at ``load_ts`` and insert a new one. Keys absent from the load stay
    open. ``open_rows`` are the stored rows with the ghost end date.
    """
    t = moment(load_ts)
    cand = per_load_versions(sat, incoming.withColumn("load_ts", t))
    skipped = cand.filter(F.col("conflict")).select(sat.key)
    hashed = cand.filter(~F.col("conflict")).select(
        sat.key, *sat.attributes, hash_diff(*sat.diff_parts()).alias("hash_diff")
    )
    old = open_rows.select(sat.key, F.col("hash_diff").alias("_old"))
    changed = hashed.join(old, sat.key, "left").filter(
        F.col("_old").isNull() | (F.col("_old") != F.col("hash_diff"))
    )
    inserted = _finish_versions(
        sat,
        changed.drop("_old").withColumn("load_dts", t).withColumn("load_end_dts", ghost()),
    )
    closed = (
        open_rows.join(changed.filter(F.col("_old").isNotNull()).select(sat.key), sat.key, "left_semi")
        .withColumn("load_end_dts", t)
    )
    return MergeResult(closed=closed, inserted=inserted, skipped=skipped)


def current_rows(history: DataFrame) -> DataFrame:
    """Open versions of a history-keeping satellite."""
    return history.filter(F.col("load_end_dts") == ghost())


def version_at(history: DataFrame, moment: Column) -> Column:
    """Predicate: the version was valid at ``moment`` (load_dts <= m < end)."""
    return (F.col("load_dts") <= moment) & (moment < F.col("load_end_dts"))


# ---------------------------------------------------------------------------
# Detail (link) satellites: one row per link key and load.
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class DetailSatellite:
    """An append-only satellite of a link: one row per link key per load.

    When a key's rows in one load differ, the one with the smallest
    ``hash_diff`` is kept. ``carry`` are link-level columns kept alongside
    (for example the campaign and event time of a show) for later joins.
    """

    name: str
    link: KeyedTable
    attributes: tuple[str, ...]
    diff_parts: Parts
    values: Named = _nothing
    carry: tuple[str, ...] = ()
    output: tuple[str, ...] = ()


def detail_rows(sat: DetailSatellite, incoming: DataFrame, changed_only: bool = False) -> DataFrame:
    """Rows of all loads in ``incoming``: one per (link key, load_ts).

    Grouping is on the link's business columns, so hashing happens once per
    distinct key and load; map-side partial aggregation absorbs repeats.
    By default a re-delivered row is stored again at every load that carries
    it; ``changed_only`` keeps a load's row only when its hash differs from
    the key's previous stored row (a window over one key's few loads).
    """
    not_null = F.lit(True)
    for c in sat.link.business:
        not_null = not_null & F.col(c).isNotNull()
    # As bytes, hashes have the same order and are half as long to shuffle.
    pick = F.struct(
        F.unhex(hash_diff(*sat.diff_parts())).alias("hash_diff"),
        *[F.col(a) for a in sat.attributes],
    )
    grouped = (
        incoming.filter(not_null)
        .groupBy(*sat.link.business, "load_ts")
        .agg(F.min(pick).alias("_pick"))
    )
    out = grouped.select(
        hash_key(*sat.link.key_parts()).alias(sat.link.hk),
        F.col("load_ts").alias("load_dts"),
        *[F.col(f"_pick.{a}").alias(a) for a in sat.attributes],
        F.lower(F.hex("_pick.hash_diff")).alias("hash_diff"),
        F.lit(RECORD_SOURCE).alias("record_source"),
        *sat.carry,
    )
    if changed_only:
        by_key = Window.partitionBy(sat.link.hk).orderBy("load_dts")
        prev = F.lag("hash_diff").over(by_key)
        out = out.withColumn("_prev", prev).filter(
            F.col("_prev").isNull() | (F.col("_prev") != F.col("hash_diff"))
        ).drop("_prev")
    for name, expr in sat.values():
        out = out.withColumn(name, expr)
    return out.select(*sat.output, *sat.carry) if sat.output else out
