"""Advertising reports over cleansed shows, campaigns, banners, installs and actions.

Every report takes ``(spark, root)`` and returns a DataFrame. Reports that
group by a small derived label aggregate by the raw value first (pre-shuffle
partial aggregation) and map the few distinct values afterwards.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.hashing import hash_key, ts_text
from vaultline.functions.text import city_key, clean_label
from vaultline.operators import business, shows as sh
from vaultline.operators.vault import current_rows
from vaultline.plans.model import campaign_status, total_budget
from vaultline.plans.warehouse import Deliveries, Warehouse
from vaultline.sources import feeds as fd

# Reference date of the campaign status reports.
STATUS_DATE = dt.date(2024, 3, 31)
# Moment at which users_as_of reads the user history.
USERS_AS_OF = dt.datetime(2024, 3, 20, 12, 0, 0)
# A banner competes in its campaign's top list from this many impressions.
TOP_MIN_IMPRESSIONS = 100
TOP_N = 5
# Sketch size of the approximate reach: exact up to 2**14 distinct users,
# relative standard error of about 0.8 % above that.
REACH_LG_ENTRIES = 14


def _shows(spark: SparkSession, root: str, keep_null_clicks: bool = False) -> DataFrame:
    return sh.unique_shows(Deliveries(spark, root).cleansed(fd.SHOWS), keep_null_clicks)


def show_key(df: DataFrame) -> DataFrame:
    """Adds ``show_key``: the show's link hash key."""
    return df.withColumn(
        "show_key",
        hash_key(
            F.col("banner_id").cast("string"),
            F.col("campaign_id").cast("string"),
            F.col("user_id").cast("string"),
            F.col("geo"),
            ts_text(F.col("timestamp")),
        ),
    )


def campaign_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """CPM, CPC and CTR per campaign and UTC day, each show counted once.

    The budget is the campaign's latest cleansed row. The campaign table is
    small and of fixed size, so adaptive execution broadcasts it.
    """
    d = Deliveries(spark, root)
    counts = (
        sh.unique_shows(d.cleansed(fd.SHOWS))
        .groupBy("campaign_id", F.to_date("timestamp").alias("event_date"))
        .agg(*sh.click_counts())
    )
    budgets = sh.latest_by_provenance(d.cleansed(fd.CAMPAIGNS), "campaign_id", "daily_budget")
    return counts.join(budgets, "campaign_id", "left").select(
        "campaign_id",
        "event_date",
        "impressions",
        "clicks",
        "daily_budget",
        *business.kpi_columns(F.col("daily_budget"), F.col("impressions"), F.col("clicks")),
    )


def ctr_by_placement_device(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, clicks and CTR per (placement, device type, os) as delivered."""
    counts = _shows(spark, root).groupBy("placement", "device_type", "os").agg(*sh.click_counts())
    return sh.with_ctr(counts)


def ctr_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, clicks and CTR per normalised city.

    Counts are taken per raw geo first; only the distinct geo texts are
    normalised, then merged by city.
    """
    per_geo = _shows(spark, root).groupBy("geo").agg(*sh.click_counts())
    merged = per_geo.withColumn("city", city_key(F.col("geo"))).groupBy("city").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")
    )
    return sh.with_ctr(merged)


def geo_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Each normalised city with every raw spelling and its row count."""
    per_geo = Deliveries(spark, root).cleansed(fd.SHOWS).groupBy("geo").agg(
        F.count(F.lit(1)).alias("rows")
    )
    named = per_geo.withColumn("city", city_key(F.col("geo")))
    variants = Window.partitionBy("city")
    return named.select(
        "city",
        F.col("geo").alias("raw_geo"),
        "rows",
        F.count(F.lit(1)).over(variants).cast("int").alias("variants"),
    )


def creative_type_ctr(spark: SparkSession, root: str) -> DataFrame:
    """CTR per creative type of the banner's latest cleansed row."""
    d = Deliveries(spark, root)
    per_banner = sh.unique_shows(d.cleansed(fd.SHOWS)).groupBy("banner_id").agg(*sh.click_counts())
    kinds = sh.latest_by_provenance(d.cleansed(fd.BANNERS), "banner_id", "creative_type")
    typed = per_banner.join(kinds, "banner_id", "left").select(
        sh.label_or_unknown(F.col("creative_type")).alias("creative_type"), "impressions", "clicks"
    )
    return sh.with_ctr(
        typed.groupBy("creative_type").agg(
            F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")
        )
    )


def top_banners_per_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Top five banners by CTR per campaign among those with 100+ impressions."""
    pairs = sh.with_ctr(
        _shows(spark, root).groupBy("campaign_id", "banner_id").agg(*sh.click_counts())
    ).filter(F.col("impressions") >= TOP_MIN_IMPRESSIONS)
    order = Window.partitionBy("campaign_id").orderBy(
        F.col("ctr").desc(), F.col("impressions").desc(), F.col("banner_id").asc()
    )
    return (
        pairs.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= TOP_N)
        .select("campaign_id", F.col("rank").cast("int"), "banner_id", "impressions", "clicks", "ctr")
    )


def budget_status(campaigns: DataFrame, as_of: dt.date) -> DataFrame:
    """Latest budget, total budget, status and days left of each campaign."""
    a = F.lit(as_of)
    latest = sh.latest_by_provenance(
        campaigns, "campaign_id", "daily_budget", "start_date", "end_date"
    )
    status = campaign_status(F.col("start_date"), F.col("end_date"), a)
    return latest.select(
        "campaign_id",
        "daily_budget",
        "start_date",
        "end_date",
        total_budget(F.col("daily_budget"), F.col("start_date"), F.col("end_date")).alias("total_budget"),
        status.alias("status"),
        F.when(status == "active", F.datediff(F.col("end_date"), a) + 1)
        .otherwise(0)
        .cast("int")
        .alias("days_left"),
    )


def campaign_budget_status(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign's latest budget and status on the status date."""
    return budget_status(Deliveries(spark, root).cleansed(fd.CAMPAIGNS), STATUS_DATE)


def campaign_status_drift(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns whose stored status differs from the status on the status date.

    The satellite fixes the status when a version is inserted and only
    budget or date changes insert one, so the stored value goes stale.
    """
    sat = current_rows(Warehouse(Deliveries(spark, root)).table("sat_campaign"))
    fresh = campaign_status(F.col("start_date"), F.col("end_date"), F.lit(STATUS_DATE))
    return sat.select(
        "campaign_id",
        F.col("status").alias("stored_status"),
        fresh.alias("fresh_status"),
        F.col("load_dts").alias("stored_since"),
    ).filter(F.col("stored_status") != F.col("fresh_status"))


def hourly_show_profile(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, clicks and CTR per UTC hour of day."""
    counts = _shows(spark, root).groupBy(F.hour("timestamp").cast("int").alias("hour")).agg(
        *sh.click_counts()
    )
    return sh.with_ctr(counts)


def campaign_daily_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users, shows and average frequency per campaign and day."""
    shows = _shows(spark, root, keep_null_clicks=True)
    per = shows.groupBy("campaign_id", F.to_date("timestamp").alias("event_date")).agg(
        F.count_distinct("user_id").alias("reach"),
        F.count(F.lit(1)).alias("impressions"),
    )
    return per.withColumn("frequency", F.col("impressions").cast("double") / F.col("reach"))


def campaign_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per campaign from mergeable theta sketches.

    Each task builds a sketch per campaign and only sketches are shuffled, so
    a campaign with a third of all rows costs one sketch per task. Sketches
    are exact below 2**14 distinct users and repeated rows never change them.
    """
    shows = Deliveries(spark, root).cleansed(fd.SHOWS)
    return shows.groupBy("campaign_id").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("user_id", REACH_LG_ENTRIES))
        .cast("bigint")
        .alias("reach_estimate")
    )


def unique_installs(cleansed_installs: DataFrame) -> DataFrame:
    """One row per (user, install time) with the first copy's source."""
    first = F.min(F.struct("src_file", "src_line", "source")).alias("_first")
    return cleansed_installs.groupBy("user_id", "install_timestamp").agg(first).select(
        "user_id", "install_timestamp", F.col("_first.source").alias("source")
    )


def install_source_daily(spark: SparkSession, root: str) -> DataFrame:
    """Installs and distinct users per UTC day and normalised source."""
    installs = unique_installs(Deliveries(spark, root).cleansed(fd.INSTALLS))
    return installs.groupBy(
        F.to_date("install_timestamp").alias("install_date"),
        clean_label(F.col("source")).alias("source_norm"),
    ).agg(F.count(F.lit(1)).alias("installs"), F.count_distinct("user_id").alias("users"))


def session_action_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, kinds of action and sign-up flag per session."""
    actions = Deliveries(spark, root).cleansed(fd.ACTIONS)
    norm = clean_label(F.col("actions"))
    kind = F.when(norm != "", norm)
    return actions.groupBy("user_id", "session_start").agg(
        F.count(F.lit(1)).alias("action_rows"),
        F.count_distinct(kind).cast("int").alias("action_kinds"),
        F.coalesce(F.bool_or(norm == "регистрация"), F.lit(False)).alias("has_signup"),
    )


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Shows, clicks, installs, sessions and actions per user.

    The three sources are stacked and aggregated once, rather than joined.
    """
    d = Deliveries(spark, root)
    zero = F.lit(0).cast("bigint")
    none_ts = F.lit(None).cast("timestamp_ntz")
    none_ses = F.lit(None).cast("timestamp_ntz")
    shows = sh.unique_shows(d.cleansed(fd.SHOWS), keep_null_clicks=True).select(
        "user_id",
        F.lit(1).cast("bigint").alias("s"),
        sh.clicked().cast("bigint").alias("c"),
        zero.alias("i"),
        zero.alias("a"),
        none_ses.alias("session"),
        F.col("timestamp").alias("ts"),
    )
    installs = unique_installs(d.cleansed(fd.INSTALLS)).select(
        "user_id", zero.alias("s"), zero.alias("c"), F.lit(1).cast("bigint").alias("i"),
        zero.alias("a"), none_ses.alias("session"), none_ts.alias("ts"),
    )
    actions = d.cleansed(fd.ACTIONS).select(
        "user_id", zero.alias("s"), zero.alias("c"), zero.alias("i"),
        F.lit(1).cast("bigint").alias("a"), F.col("session_start").alias("session"),
        none_ts.alias("ts"),
    )
    stacked = reduce(DataFrame.unionByName, [shows, installs, actions])
    return stacked.groupBy("user_id").agg(
        F.sum("s").alias("shows"),
        F.coalesce(F.sum("c"), F.lit(0)).alias("clicks"),
        F.sum("i").alias("installs"),
        F.count_distinct("session").alias("sessions"),
        F.sum("a").alias("actions"),
        F.min("ts").alias("first_show"),
        F.max("ts").alias("last_show"),
    )


def frequency_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, how many users saw it n times, for every n that occurs."""
    per_user = _shows(spark, root, keep_null_clicks=True).groupBy("campaign_id", "user_id").agg(
        F.count(F.lit(1)).alias("shows_per_user")
    )
    return per_user.groupBy("campaign_id", "shows_per_user").agg(
        F.count(F.lit(1)).alias("users")
    )


def attach_user_version(shows: DataFrame, sat_user: DataFrame) -> DataFrame:
    """Each show with the user version valid at its time (NULLs when none).

    An equi-join on the user with the validity range as a join condition: each
    show meets only its own user's few versions (at most one per load), and
    adaptive skew handling splits a hot user's shows across tasks.
    """
    versions = sat_user.select(
        F.col("user_id").alias("_uid"), "load_dts", "load_end_dts", "segment", "tariff", "is_active"
    )
    cond = (
        (F.col("user_id") == F.col("_uid"))
        & (F.col("load_dts") <= F.col("timestamp"))
        & (F.col("timestamp") < F.col("load_end_dts"))
    )
    return shows.join(versions, cond, "left").drop("_uid", "load_dts", "load_end_dts")


def _shows_with_versions(spark: SparkSession, root: str) -> DataFrame:
    d = Deliveries(spark, root)
    shows = show_key(sh.unique_shows(d.cleansed(fd.SHOWS)))
    sat_user = Warehouse(d).table("sat_user")
    return attach_user_version(shows, sat_user)


def shows_with_user_version(spark: SparkSession, root: str) -> DataFrame:
    """Each show with segment, tariff and activity of the user at show time."""
    return _shows_with_versions(spark, root).select(
        "show_key",
        "user_id",
        F.col("timestamp").alias("event_ts"),
        "segment",
        "tariff",
        "is_active",
    )


def segment_daily_ctr(spark: SparkSession, root: str) -> DataFrame:
    """Daily CTR per user segment valid at show time."""
    rows = _shows_with_versions(spark, root)
    counts = rows.groupBy(
        sh.label_or_unknown(F.col("segment")).alias("segment"),
        F.to_date("timestamp").alias("event_date"),
    ).agg(*sh.click_counts())
    return sh.with_ctr(counts)


def users_as_of(spark: SparkSession, root: str, moment: dt.datetime = USERS_AS_OF) -> DataFrame:
    """Each user's attributes as the vault knew them at ``moment``."""
    sat = Warehouse(Deliveries(spark, root)).table("sat_user")
    m = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    return sat.filter((F.col("load_dts") <= m) & (m < F.col("load_end_dts"))).select(
        "user_id", "segment", "tariff", "date_create", "date_end", "is_active", "load_dts"
    )


def tariff_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of consecutive user versions whose tariff differs, by (from, to)."""
    sat = Warehouse(Deliveries(spark, root)).table("sat_user")
    by_user = Window.partitionBy("user_id").orderBy("load_dts")
    moves = sat.select(
        "user_id",
        F.lag("tariff").over(by_user).alias("from_tariff"),
        F.col("tariff").alias("to_tariff"),
        F.row_number().over(by_user).alias("_n"),
    ).filter((F.col("_n") > 1) & ~F.col("from_tariff").eqNullSafe(F.col("to_tariff")))
    return moves.groupBy("from_tariff", "to_tariff").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("user_id").alias("users")
    )
