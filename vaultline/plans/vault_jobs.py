"""Vault tables as they stand after loading every delivery date in order.

Each job takes ``(spark, root)`` and returns one vault table (or a report on
the vault), computed by the bulk plans of ``vaultline.plans.warehouse``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.hashing import hash_key
from vaultline.operators import business
from vaultline.operators.staging import parse_cell
from vaultline.operators.vault import current_rows
from vaultline.plans import model
from vaultline.plans.warehouse import Deliveries, Warehouse
from vaultline.sources import feeds as fd


# Tables built from several vault tables read the same feeds more than once;
# those jobs type each feed once and reuse it.
_COMPOSITE = ("sat_eff_banner_campaign", "bsat_show_metrics")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return Warehouse(Deliveries(spark, root, reuse=name in _COMPOSITE)).stored(name)


def hub_user(spark: SparkSession, root: str) -> DataFrame:
    """Every user id seen in users, shows, actions or installs, first load kept."""
    return _table(spark, root, "hub_user")


def hub_banner(spark: SparkSession, root: str) -> DataFrame:
    """Every banner id seen in banner snapshots or shows."""
    return _table(spark, root, "hub_banner")


def hub_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Every campaign id seen in campaign snapshots or shows."""
    return _table(spark, root, "hub_campaign")


def hub_geo(spark: SparkSession, root: str) -> DataFrame:
    """Every raw show location, with a constant country."""
    return _table(spark, root, "hub_geo")


def hub_session(spark: SparkSession, root: str) -> DataFrame:
    """Every (user, session start) seen in actions."""
    return _table(spark, root, "hub_session")


def lnk_show(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct show event with its four hub keys."""
    return _table(spark, root, "lnk_show")


def lnk_install(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct install of a user."""
    return _table(spark, root, "lnk_install")


def lnk_action(spark: SparkSession, root: str) -> DataFrame:
    """One row per session, linking user and session hubs."""
    return _table(spark, root, "lnk_action")


def lnk_banner_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Every banner and campaign pair seen together in shows."""
    return _table(spark, root, "lnk_banner_campaign")


def sat_user(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every user's attributes with its validity interval."""
    return _table(spark, root, "sat_user")


def sat_banner(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every banner's attributes."""
    return _table(spark, root, "sat_banner")


def sat_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every campaign's budget and dates, status fixed at insert."""
    return _table(spark, root, "sat_campaign")


def sat_show_detail(spark: SparkSession, root: str) -> DataFrame:
    """Show details per show and load (shows with NULL is_clicked set aside)."""
    return _table(spark, root, "sat_show_detail")


def sat_install_detail(spark: SparkSession, root: str) -> DataFrame:
    """Install source per install and load."""
    return _table(spark, root, "sat_install_detail")


def sat_action_detail(spark: SparkSession, root: str) -> DataFrame:
    """One action type per session and load."""
    return _table(spark, root, "sat_action_detail")


def sat_eff_banner_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Effectivity of every banner-campaign pair at every load."""
    return _table(spark, root, "sat_eff_banner_campaign")


def bsat_show_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Each show scored once with its campaign-day CPM, CPC and CTR."""
    return _table(spark, root, "bsat_show_metrics")


def campaign_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Impressions and clicks per campaign and event day over every detail row."""
    details = Warehouse(Deliveries(spark, root)).table("sat_show_detail")
    return business.campaign_daily_counts(details).select(
        hash_key(F.col("campaign_id").cast("string")).alias("hub_campaign_hk"),
        "campaign_id",
        "event_date",
        "impressions",
        "clicks",
    )


def _history_sats():
    return [(s.name, s.hk) for s in model.HISTORY_SATELLITES]


def current_user_versions(spark: SparkSession, root: str) -> DataFrame:
    """The open version of every user, banner and campaign."""
    w = Warehouse(Deliveries(spark, root, reuse=True))
    parts = [
        current_rows(w.table(name)).select(
            F.lit(name).alias("satellite"), F.col(hk).alias("hub_hk"), "load_dts", "hash_diff"
        )
        for name, hk in _history_sats()
    ]
    return reduce(DataFrame.unionByName, parts)


def scd2_merge_counts(spark: SparkSession, root: str) -> DataFrame:
    """Versions closed, inserted and keys skipped per load and satellite."""
    w = Warehouse(Deliveries(spark, root, reuse=True))
    cal = w.calendar
    grid = spark.range(1).select(
        F.explode(F.sequence(F.lit(cal.first), F.lit(cal.last))).alias("load_date")
    )
    parts = []
    for name, _ in _history_sats():
        hist = w.table(name)
        inserted = hist.groupBy(F.to_date("load_dts").alias("load_date")).agg(
            F.count(F.lit(1)).alias("inserted")
        )
        closed = (
            hist.filter(F.col("load_end_dts") != business.ghost())
            .groupBy(F.to_date("load_end_dts").alias("load_date"))
            .agg(F.count(F.lit(1)).alias("closed"))
        )
        skipped = w.scd2_skipped(name).groupBy(F.to_date("load_ts").alias("load_date")).agg(
            F.count(F.lit(1)).alias("skipped")
        )
        parts.append(
            grid.join(closed, "load_date", "left")
            .join(inserted, "load_date", "left")
            .join(skipped, "load_date", "left")
            .select(
                "load_date",
                F.lit(name).alias("satellite"),
                *[
                    F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                    for c in ("closed", "inserted", "skipped")
                ],
            )
        )
    return reduce(DataFrame.unionByName, parts)


def campaign_effectivity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign and load date: linked banner pairs and how many were effective."""
    w = Warehouse(Deliveries(spark, root, reuse=True))
    eff = w.table("sat_eff_banner_campaign")
    pairs = w.table("lnk_banner_campaign").select("lnk_banner_campaign_hk", "hub_campaign_hk")
    campaigns = w.table("hub_campaign").select("hub_campaign_hk", "campaign_id")
    return (
        eff.join(pairs, "lnk_banner_campaign_hk")
        .groupBy("hub_campaign_hk", F.to_date("load_dts").alias("load_date"))
        .agg(
            F.count(F.lit(1)).alias("linked_pairs"),
            F.count_if("is_effective").alias("effective_pairs"),
        )
        .join(campaigns, "hub_campaign_hk")
        .select("campaign_id", "load_date", "linked_pairs", "effective_pairs")
    )


def vanished_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Users, banners and campaigns that are still current although the newest snapshot lacks them.

    The merge leaves keys that a snapshot omits open, so deletions show only
    here. A delivered row lists its id even if staging rejects it.
    """
    deliveries = Deliveries(spark, root)
    w, parts = Warehouse(deliveries), []
    for sat, feed in zip(model.HISTORY_SATELLITES, (fd.USERS, fd.BANNERS, fd.CAMPAIGNS)):
        raw = deliveries.raw(feed).select(parse_cell(feed.column(sat.key), F.col(sat.key)).alias("id"), fd.delivery_date(F.col("src_file")).alias("day"))
        seen = raw.groupBy("id").agg(F.max("day").alias("last_seen"))
        newest_first = Window.orderBy(F.desc("last_seen"))  # one row per delivery date
        snapshots = raw.select(F.col("day").alias("last_seen")).distinct().withColumn("missed_snapshots", F.row_number().over(newest_first) - 1)
        current = current_rows(w.table(sat.name)).select(F.col(sat.key).alias("id"))
        gone = current.join(seen, "id").join(snapshots, "last_seen").filter("missed_snapshots > 0")
        parts.append(gone.select(F.lit(sat.name).alias("satellite"), F.col("id").cast("bigint").alias("business_id"), "last_seen", "missed_snapshots"))
    return reduce(DataFrame.unionByName, parts)
