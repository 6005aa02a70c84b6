"""Incremental vault load: one delivery date into a stored vault.

Storage layout under the vault folder ``V``:

* every attempt at a load writes new folders ``V/<table>/<kind>/<load>`` and
  changes none that exist. ``rows`` has what it adds to a staged or cleansed
  feed, hub, link, detail satellite, the show metrics or a quarantine; a
  history-keeping table has the versions it ``closed`` and all versions
  ``open`` after it;
* two helper tables keep a load from reading all history:
  ``campaign_day_counts`` adds up each load's impressions and clicks, and
  ``waiting_shows`` has the shows whose campaign has no version yet;
* ``V/_reports/<load>`` holds the load's counts and quality checks;
* ``V/_loads`` names the finished loads. It is written last, so that a failed
  attempt is never read. The last date can be loaded again, which replaces its
  load; older dates are refused, as later loads build on them.

``backfill`` writes the same layout from the bulk plans for every delivery up
to a date, so a new vault starts from history in one pass and continues
incrementally.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import business, vault
from vaultline.operators.staging import REJECT, cleansed_rows, typed_with_verdict
from vaultline.plans import model
from vaultline.plans.load_report import load_report
from vaultline.plans.warehouse import Deliveries, Warehouse
from vaultline.session import run_dir
from vaultline.sources import feeds as fd
from vaultline.sources.sinks import append_counted, path_exists

HISTORY_TABLES = ("sat_user", "sat_banner", "sat_campaign", "sat_eff_banner_campaign")
DAY_COUNTS, WAITING, SET_ASIDE = "campaign_day_counts", "waiting_shows", "show_detail_quarantine"


@dataclass
class VaultStore:
    """A stored vault under ``path``; empty tables take their shape from ``shapes``."""

    spark: SparkSession
    path: str
    shapes: Warehouse
    day: str | None = None
    load: str | None = None
    written: set[str] = field(default_factory=set)

    def begin(self, day: dt.date) -> VaultStore:
        """The vault as a new load of ``day`` sees it; a date before the last load is refused."""
        if any(load[:10] > day.isoformat() for load in self.loads()[-1:]):
            raise ValueError(f"{day} comes before {self.loads()[-1][:10]}, which is loaded already")
        return replace(self, day=day.isoformat(), load=f"{day.isoformat()}-{uuid.uuid4().hex[:12]}", written=set())

    def publish(self) -> None:
        """Make everything this load wrote part of the vault."""
        row = [(self.day, self.load, time.time_ns())]
        self.spark.createDataFrame(row, "load_date string, load string, at long").coalesce(1).write.mode("append").parquet(f"{self.path}/_loads")

    def loads(self) -> list[str]:
        """Finished loads in order of their dates; within a load, those before its date."""
        if not path_exists(self.spark, f"{self.path}/_loads"):
            return []
        found: list[tuple[str, str]] = []
        for row in sorted(self.spark.read.parquet(f"{self.path}/_loads").collect(), key=lambda r: r["at"]):
            found = [x for x in found if x[0] < row["load_date"]] + [(row["load_date"], row["load"])]
        return [load for date, load in found if self.day is None or date < self.day]

    def _read(self, name: str, kind: str, loads: list[str]) -> DataFrame:
        if f"{name}/{kind}" in self.written:
            loads = [*loads, self.load]
        if not loads:
            shape = self.shapes.table("lnk_show" if name in (DAY_COUNTS, WAITING) else name).filter(F.lit(False))
            return shape if name != DAY_COUNTS else business.campaign_daily_counts(self.shapes.table("sat_show_detail").filter(F.lit(False)))
        return self.spark.read.parquet(*(f"{self.path}/{name}/{kind}/{load}" for load in loads))

    def _write(self, name: str, kind: str, rows: DataFrame) -> int:
        count = append_counted(rows, f"{self.path}/{name}/{kind}/{self.load}")
        self.written.add(f"{name}/{kind}")
        return count

    def table(self, name: str) -> DataFrame:
        """Every stored row of a table (closed and open versions for history)."""
        if name in HISTORY_TABLES:
            return self._read(name, "closed", self.loads()).unionByName(self.open_rows(name))
        return self._read(name, "rows", self.loads())

    def open_rows(self, name: str) -> DataFrame:
        return self._read(name, "open", [] if f"{name}/open" in self.written else self.loads()[-1:])

    def added(self, name: str) -> DataFrame:
        """What this load has written to a table."""
        return self.spark.read.parquet(f"{self.path}/{name}/rows/{self.load}")

    def append(self, name: str, rows: DataFrame) -> int:
        return self._write(name, "rows", rows)

    def stage(self, deliveries: Deliveries) -> Deliveries:
        """Write the staged and the cleansed rows of all feeds; the result reads the latter."""
        cleansed = {}
        for feed in fd.FEEDS:
            self.append(f"staging/{feed.table}", typed_with_verdict(deliveries.raw(feed), feed))
            accepted = self.added(f"staging/{feed.table}").filter(F.col(REJECT).isNull()).drop(REJECT)
            self.append(f"cleansed/{feed.table}", cleansed_rows(accepted, feed))
            cleansed[feed.table] = self.added(f"cleansed/{feed.table}")
        return Deliveries(self.spark, deliveries.root, deliveries.day, deliveries.through, cleansed=cleansed)

    def close(self, name: str, rows: DataFrame) -> int:
        return self._write(name, "closed", rows)

    def write_open(self, name: str, rows: DataFrame) -> int:
        return self._write(name, "open", rows)


def _counts(table: str, inserted: int, closed: int = 0, skipped: int = 0) -> tuple:
    return (table, inserted, closed, skipped)


def load_increment(store: VaultStore, root: str, day: dt.date) -> DataFrame:
    """Load the deliveries of ``day`` into ``store``; return the load's counts.

    Order follows the model: hubs, links, satellites, then the business vault,
    each stage reading what the previous ones stored.
    """
    spark, store = store.spark, store.begin(day)
    t = dt.datetime.combine(day, dt.time(3, 0))
    incoming = Warehouse(store.stage(Deliveries(spark, root, day=day.isoformat())))
    rows: list[tuple] = []

    for spec in model.HUBS + model.LINKS:
        new = vault.keyed_new_rows(spec, incoming.inputs(spec.name), store.table(spec.name), t)
        rows.append(_counts(spec.name, store.append(spec.name, new)))

    for sat in model.DETAIL_SATELLITES:
        rows.append(_counts(sat.name, store.append(sat.name, vault.detail_rows(sat, incoming.inputs(sat.name)))))
    store.append(SET_ASIDE, incoming.show_detail_quarantine())
    store.append(DAY_COUNTS, business.campaign_daily_counts(store.added("sat_show_detail")))

    for sat in model.HISTORY_SATELLITES:
        open_now = store.open_rows(sat.name)
        merge = vault.scd2_merge(sat, open_now, incoming.inputs(sat.name), t)
        closed = store.close(sat.name, merge.closed)
        kept = open_now.join(merge.closed.select(sat.key), sat.key, "left_anti")
        store.write_open(sat.name, kept.unionByName(merge.inserted))
        inserted = merge.inserted.count()
        rows.append(_counts(sat.name, inserted, closed, merge.skipped.count()))

    # Effectivity: close every open row, open one per linked pair.
    eff = "sat_eff_banner_campaign"
    t_col = vault.moment(t)
    closed = store.close(eff, store.open_rows(eff).withColumn("load_end_dts", t_col))
    calendar = business.LoadCalendar(day, day)
    pairs = store.table("lnk_banner_campaign")
    campaigns_now = store.open_rows("sat_campaign").withColumn("load_end_dts", vault.ghost())
    opened = business.effectivity_history(
        pairs.withColumn("load_dts", t_col), campaigns_now.withColumn("load_dts", t_col), calendar
    )
    rows.append(_counts(eff, store.write_open(eff, opened), closed))

    # Show metrics: new shows and those still waiting, if their campaign has an open version now.
    metrics, campaigns = "bsat_show_metrics", store.open_rows("sat_campaign")
    unscored = store.added("lnk_show").unionByName(store.open_rows(WAITING))
    counts = store.table(DAY_COUNTS).groupBy("campaign_id", "event_date").agg(*[F.sum(c).alias(c) for c in ("impressions", "clicks")])
    rows.append(_counts(metrics, store.append(metrics, business.score_shows(unscored, counts, campaigns, t_col))))
    store.write_open(WAITING, unscored.join(campaigns, "hub_campaign_hk", "left_anti").select(unscored.columns))

    changes = spark.createDataFrame(rows, "check_name string, inserted long, closed long, skipped long")
    report = load_report(store.table, day, day).join(changes.drop("inserted"), "check_name", "left")
    report.select("load_date", "check_name", "value", "added", "closed", "skipped", "is_issue").write.parquet(f"{store.path}/_reports/{store.load}")
    store.publish()
    return spark.read.parquet(f"{store.path}/_reports/{store.load}")


def backfill(store: VaultStore, root: str, through: dt.date) -> None:
    """Write every table as loaded through ``through``, from the bulk plans."""
    store = store.begin(through)
    deliveries = Deliveries(store.spark, root, through=through.isoformat())
    calendar = business.LoadCalendar(deliveries.calendar().first, through)
    w = Warehouse(store.stage(deliveries), calendar)
    derived = {
        "sat_eff_banner_campaign": lambda: business.effectivity_history(store.table("lnk_banner_campaign"), store.table("sat_campaign"), calendar),
        "bsat_show_metrics": lambda: business.show_metrics_history(store.table("lnk_show"), store.table("sat_show_detail"), store.table("sat_campaign"), calendar),
    }
    for name in model.VAULT_TABLES:
        table = derived[name]() if name in derived else w.table(name)
        if name in HISTORY_TABLES:
            store.close(name, table.filter(F.col("load_end_dts") != vault.ghost()))
            store.write_open(name, vault.current_rows(table))
        else:
            store.append(name, table)
    store.append(SET_ASIDE, w.show_detail_quarantine())
    store.append(DAY_COUNTS, business.campaign_daily_counts(store.table("sat_show_detail")))
    # A campaign stays open once it has a version, so the shows without metrics are those of campaigns without any.
    store.write_open(WAITING, store.table("lnk_show").join(store.table("sat_campaign"), "hub_campaign_hk", "left_anti"))
    store.publish()


def stored_vault(spark: SparkSession, root: str) -> tuple[VaultStore, business.LoadCalendar]:
    """A new stored vault with every delivery of ``root`` loaded, and the dates of its loads."""
    calendar = Deliveries(spark, root).calendar()
    store = VaultStore(spark, run_dir(spark, "vault"), Warehouse(Deliveries(spark, root), calendar))
    backfill(store, root, calendar.last)
    return store, calendar


def vault_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Row counts, orphans, open versions and a verdict at the end of every daily load.

    The vault is stored once with all loads. As every row has its load time
    and every version its interval, the stored tables also tell how they stood
    after each earlier load.
    """
    store, calendar = stored_vault(spark, root)
    path = f"{store.path}/_reports/daily"
    load_report(store.table, calendar.first, calendar.last).write.partitionBy("load_date").parquet(path)
    return spark.read.parquet(path).select("load_date", "check_name", "value", "added", "is_issue")


def run_vault_load(spark: SparkSession, root: str) -> DataFrame:
    """Backfill the vault through the day before the last delivery, then load that day.

    Returns the last load's report: the checks of ``vault_load_report``, with
    the versions closed and the keys skipped per table.
    """
    calendar = Deliveries(spark, root).calendar()
    path = run_dir(spark, "vault")
    store = VaultStore(spark, path, Warehouse(Deliveries(spark, root), calendar))
    if calendar.last > calendar.first:
        backfill(store, root, calendar.last - dt.timedelta(days=1))
    return load_increment(store, root, calendar.last)
