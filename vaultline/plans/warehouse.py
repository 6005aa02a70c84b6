"""Whole-warehouse plans: feeds -> staged -> cleansed -> vault tables.

``Deliveries`` gives the staged and cleansed rows of every delivery (or of one
delivery date). ``Warehouse`` builds the seventeen vault tables from them in
bulk, as they stand after loading every delivery date in order. Each table is
a lazy DataFrame; nothing is collected except the two calendar bounds.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import business, vault
from vaultline.operators.staging import cleansed_rows, rejected_rows, staged_rows
from vaultline.plans import model
from vaultline.sources import feeds as fd


class Deliveries:
    """Raw, staged, rejected and cleansed rows of the six feeds.

    ``day`` (``yyyy-MM-dd``) keeps only the files delivered that day; ``through``
    keeps the files delivered up to and including that day. Without either,
    every delivery is included, each row stamped with its own load time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        day: str | None = None,
        through: str | None = None,
        reuse: bool = False,
        cleansed: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.day = day
        self.through = through
        # With ``reuse``, each feed is typed once per job and kept (memory,
        # then disk) for every table built from it; lost blocks are recomputed.
        self.reuse = reuse
        # Cleansed rows that are stored already, by feed table.
        self._kept: dict[str, DataFrame] = cleansed or {}

    def raw(self, feed: fd.Feed) -> DataFrame:
        rows = fd.read_feed(self.spark, self.root, feed)
        if self.day:
            rows = fd.for_delivery(rows, self.day)
        if self.through:
            rows = fd.delivered_through(rows, self.through)
        return rows

    def staged(self, feed: fd.Feed) -> DataFrame:
        return staged_rows(self.raw(feed), feed)

    def rejected(self, feed: fd.Feed) -> DataFrame:
        return rejected_rows(self.raw(feed), feed)

    def cleansed(self, feed: fd.Feed) -> DataFrame:
        if feed.table not in self._kept:
            if not self.reuse:
                return cleansed_rows(self.staged(feed), feed)
            rows = cleansed_rows(self.staged(feed), feed)
            self._kept[feed.table] = rows.persist(StorageLevel.MEMORY_AND_DISK)
        return self._kept[feed.table]

    def calendar(self) -> business.LoadCalendar:
        """First and last delivery date over all six feeds (one small job)."""
        days = reduce(
            DataFrame.unionByName,
            [
                fd.read_feed(self.spark, self.root, f).select(
                    fd.delivery_date(F.col("src_file")).alias("d")
                )
                for f in fd.FEEDS
            ],
        )
        row = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
        if row is None or row["lo"] is None:
            today = dt.date.today()
            return business.LoadCalendar(today, today)
        return business.LoadCalendar(row["lo"], row["hi"])


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


class Warehouse:
    """The vault tables after loading every delivery in order (bulk build)."""

    def __init__(self, deliveries: Deliveries, calendar: business.LoadCalendar | None = None):
        self.d = deliveries
        self._calendar = calendar

    @cached_property
    def calendar(self) -> business.LoadCalendar:
        return self._calendar or self.d.calendar()

    # -- cleansed inputs -------------------------------------------------
    def _c(self, feed: fd.Feed, *cols: str) -> DataFrame:
        return self.d.cleansed(feed).select(*cols, "load_ts")

    def inputs(self, name: str) -> DataFrame:
        """The cleansed rows (business columns and load_ts) feeding a table."""
        shows, actions, installs = fd.SHOWS, fd.ACTIONS, fd.INSTALLS
        users, banners, campaigns = fd.USERS, fd.BANNERS, fd.CAMPAIGNS
        if name == "hub_user":
            return _union([self._c(f, "user_id") for f in (users, shows, actions, installs)])
        if name == "hub_banner":
            return _union([self._c(f, "banner_id") for f in (banners, shows)])
        if name == "hub_campaign":
            return _union([self._c(f, "campaign_id") for f in (campaigns, shows)])
        if name == "hub_geo":
            return self._c(shows, "geo")
        if name in ("hub_session", "lnk_action"):
            return self._c(actions, "user_id", "session_start")
        if name in ("lnk_show", "lnk_banner_campaign"):
            return self._c(shows, "banner_id", "campaign_id", "user_id", "geo", "timestamp")
        if name == "lnk_install":
            return self._c(installs, "user_id", "install_timestamp")
        if name == "sat_user":
            return self._c(users, "user_id", *model.SAT_USER.attributes)
        if name == "sat_banner":
            return self._c(banners, "banner_id", *model.SAT_BANNER.attributes)
        if name == "sat_campaign":
            rows = self._c(campaigns, "campaign_id", *model.SAT_CAMPAIGN.attributes)
            return rows.withColumn("daily_budget", F.col("daily_budget").cast("decimal(15,2)"))
        if name == "sat_show_detail":
            return self.d.cleansed(shows).filter(F.col("is_clicked").isNotNull())
        if name == "sat_install_detail":
            return self.d.cleansed(installs)
        if name == "sat_action_detail":
            return self.d.cleansed(actions)
        raise KeyError(name)

    def show_detail_quarantine(self) -> DataFrame:
        """Cleansed shows set aside from the detail satellite: NULL is_clicked."""
        return self.d.cleansed(fd.SHOWS).filter(F.col("is_clicked").isNull())

    # -- vault tables ----------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """One vault table by name (see ``model.VAULT_TABLES``)."""
        specs = {s.name: s for s in model.HUBS + model.LINKS}
        if name in specs:
            return vault.keyed_history(specs[name], self.inputs(name))
        hist = {s.name: s for s in model.HISTORY_SATELLITES}
        if name in hist:
            return vault.scd2_history(hist[name], self.inputs(name))
        detail = {s.name: s for s in model.DETAIL_SATELLITES}
        if name in detail:
            return vault.detail_rows(detail[name], self.inputs(name))
        if name == "sat_eff_banner_campaign":
            return business.effectivity_history(
                self.table("lnk_banner_campaign"), self.table("sat_campaign"), self.calendar
            )
        if name == "bsat_show_metrics":
            return business.show_metrics_history(
                self.table("lnk_show"),
                self.table("sat_show_detail"),
                self.table("sat_campaign"),
                self.calendar,
            )
        raise KeyError(name)

    def stored(self, name: str) -> DataFrame:
        """A vault table with exactly its stored columns (no carried helpers)."""
        df = self.table(name)
        spec = next(
            (s for s in model.HUBS + model.LINKS + model.HISTORY_SATELLITES + model.DETAIL_SATELLITES
             if s.name == name),
            None,
        )
        if spec is not None and spec.output:
            cols = [c for c in spec.output if c not in _HELPER_COLUMNS.get(name, ())]
            return df.select(*cols)
        return df

    def scd2_skipped(self, name: str) -> DataFrame:
        sat = {s.name: s for s in model.HISTORY_SATELLITES}[name]
        return vault.scd2_skipped(sat, self.inputs(name))


# Business keys kept on satellites for joins, not part of the stored table.
_HELPER_COLUMNS = {
    "sat_user": ("user_id",),
    "sat_banner": ("banner_id",),
    "sat_campaign": ("campaign_id",),
}
