"""Business vault: campaign effectivity and per-show campaign-day metrics.

Both tables depend on the order of loads. Their bulk forms use the load
calendar (every delivery date from the first to the last is one load at
03:00:00) and expand *small* per-campaign facts over it, so that every join
is an equi-join on (campaign, day) instead of a range join over history:

* a campaign version valid from load A to load B becomes one row per load
  date in [A, B) - campaigns times days, independent of show volume;
* cumulative detail counts per (campaign, event day) become one row per load
  date from the first load that stored a detail row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.operators.vault import ghost
from vaultline.sources.feeds import LOAD_HOUR

EFFECTIVITY_SOURCE = "calculated.effectivity"
METRICS_SOURCE = "calculated.bsat_show_metrics"


@dataclass(frozen=True)
class LoadCalendar:
    """Every delivery date from ``first`` to ``last`` is one load."""

    first: dt.date
    last: dt.date

    def load_time(self, day: Column) -> Column:
        return F.timestamp_add("HOUR", F.lit(LOAD_HOUR), day.cast("timestamp_ntz"))

    @property
    def last_lit(self) -> Column:
        return F.lit(self.last)

    def days(self) -> list[dt.date]:
        n = (self.last - self.first).days
        return [self.first + dt.timedelta(days=i) for i in range(n + 1)]


def _end_day(load_end_dts: Column, calendar: LoadCalendar) -> Column:
    """Last load date a version is open for (inclusive)."""
    return F.when(load_end_dts == ghost(), calendar.last_lit).otherwise(
        F.date_sub(F.to_date(load_end_dts), 1)
    )


def campaign_version_days(sat_campaign: DataFrame, calendar: LoadCalendar) -> DataFrame:
    """One row per (campaign, load date) with the version open at that load."""
    return sat_campaign.select(
        "hub_campaign_hk",
        "daily_budget",
        "start_date",
        "end_date",
        "status",
        F.explode(
            F.sequence(F.to_date("load_dts"), _end_day(F.col("load_end_dts"), calendar))
        ).alias("load_date"),
    )


def effectivity_history(
    lnk_banner_campaign: DataFrame,
    sat_campaign: DataFrame,
    calendar: LoadCalendar,
    dates_only: bool = False,
) -> DataFrame:
    """Every version of the banner-campaign effectivity satellite.

    At each load every open row is closed and each pair linked so far gets a
    new open row, so a pair has one row per load from its first load on. A
    pair is effective when its campaign's open version is ``active`` and the
    load date lies within the campaign dates; false without a version.
    ``dates_only`` ignores the stored status, which goes stale because it is
    only set when a version is inserted. Each pair meets its campaign's
    effective days as one row; only then does it become a row per load.
    """
    effective = (
        (F.lit(dates_only) | (F.col("status") == "active"))
        & (F.col("start_date") <= F.col("load_date"))
        & (F.col("load_date") <= F.col("end_date"))
    )
    effective_days = (
        campaign_version_days(sat_campaign, calendar)
        .filter(effective)
        .groupBy("hub_campaign_hk")
        .agg(F.collect_set("load_date").alias("_days"))
    )
    joined = lnk_banner_campaign.join(effective_days, "hub_campaign_hk", "left").select(
        "lnk_banner_campaign_hk",
        "_days",
        F.explode(F.sequence(F.to_date("load_dts"), calendar.last_lit)).alias("load_date"),
    )
    return joined.select(
        "lnk_banner_campaign_hk",
        calendar.load_time(F.col("load_date")).alias("load_dts"),
        F.when(F.col("load_date") == calendar.last_lit, ghost())
        .otherwise(calendar.load_time(F.date_add("load_date", 1)))
        .alias("load_end_dts"),
        F.coalesce(F.array_contains("_days", F.col("load_date")), F.lit(False)).alias("is_effective"),
        F.lit(EFFECTIVITY_SOURCE).alias("record_source"),
    )


def show_detail_facts(sat_show_detail: DataFrame) -> DataFrame:
    """Stored show-detail rows with the campaign and UTC event day of their show.

    ``sat_show_detail`` must carry ``campaign_id`` and ``timestamp`` from its
    link (the bulk and incremental detail loaders keep them).
    """
    return sat_show_detail.select(
        "campaign_id",
        F.to_date("timestamp").alias("event_date"),
        "load_dts",
        "is_clicked",
    )


def campaign_daily_counts(show_details: DataFrame) -> DataFrame:
    """Impressions and clicks per campaign and event day over all detail rows.

    A show stored in two loads counts twice, as the detail satellite holds it
    twice. Partial aggregation runs before the shuffle, so a hot campaign costs
    one row per partition, not one per show.
    """
    return (
        show_detail_facts(show_details)
        .groupBy("campaign_id", "event_date")
        .agg(
            F.count(F.lit(1)).alias("impressions"),
            F.count_if(F.col("is_clicked")).alias("clicks"),
        )
    )


def first_details(show_details: DataFrame) -> DataFrame:
    """The first stored detail row of each show."""
    first = F.min_by(F.struct(*[c for c in show_details.columns if c != "lnk_show_hk"]), "load_dts")
    return show_details.groupBy("lnk_show_hk").agg(first.alias("_d")).select("lnk_show_hk", "_d.*")


def cumulative_counts_by_load(
    show_details: DataFrame, calendar: LoadCalendar, latest_detail: bool = False
) -> DataFrame:
    """(campaign, event day, load date) -> detail rows stored up to that load.

    One row per load date from the first load that stored a row for that
    campaign-day to the last load. By default every stored row counts, so a
    re-delivered show counts once per load that stored it; ``latest_detail``
    counts each show once, from its first stored row.
    """
    if latest_detail:
        show_details = first_details(show_details)
    per_load = (
        show_detail_facts(show_details)
        .withColumn("load_date", F.to_date("load_dts"))
        .groupBy("campaign_id", "event_date", "load_date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("is_clicked")).alias("c"),
        )
    )
    w = Window.partitionBy("campaign_id", "event_date").orderBy("load_date")
    running = per_load.select(
        "campaign_id",
        "event_date",
        "load_date",
        F.sum("n").over(w).alias("impressions"),
        F.sum("c").over(w).alias("clicks"),
        F.coalesce(F.date_sub(F.lead("load_date").over(w), 1), calendar.last_lit).alias("_until"),
    )
    return running.select(
        "campaign_id",
        "event_date",
        F.explode(F.sequence(F.col("load_date"), F.col("_until"))).alias("score_date"),
        "impressions",
        "clicks",
    )


def _ratio(num: Column, den: Column, scale_type: str) -> Column:
    """num / den rounded half away from zero to 6 places; 0 when den is 0, NULL when it doesn't fit."""
    q = F.try_divide(num, den.cast("decimal(20,0)"))
    return F.when(den > 0, F.round(q, 6)).otherwise(F.lit(0)).try_cast(scale_type)


def kpi_columns(budget: Column, impressions: Column, clicks: Column) -> list[Column]:
    """CPM, CPC and CTR with exact decimal arithmetic; no budget gives NULL costs."""
    def cost(value: Column) -> Column:
        return F.when(budget.isNotNull(), value)

    return [
        cost(_ratio(budget * F.lit(1000), impressions, "decimal(15,6)")).alias("cpm"),
        cost(_ratio(budget, clicks, "decimal(15,6)")).alias("cpc"),
        _ratio(clicks.cast("decimal(20,0)"), impressions, "decimal(10,6)").alias("ctr"),
    ]


def show_metrics_history(
    lnk_show: DataFrame,
    show_details: DataFrame,
    sat_campaign: DataFrame,
    calendar: LoadCalendar,
    latest_detail: bool = False,
) -> DataFrame:
    """Every row of the show-metrics satellite after replaying all loads.

    A show is scored once, at the first load where both its link row exists and
    its campaign has an open version: the later of the two first loads. Its
    values use the campaign-day counts stored up to that load and that load's
    budget. Metrics are computed per distinct (campaign, event day, link day),
    which are few, and joined to the shows once.
    """
    shows = lnk_show.select(
        "lnk_show_hk",
        "hub_campaign_hk",
        "campaign_id",
        F.to_date("event_timestamp").alias("event_date"),
        F.to_date("load_dts").alias("_link_day"),
    )
    first_version = sat_campaign.groupBy("hub_campaign_hk").agg(
        F.min(F.to_date("load_dts")).alias("_first_version_day")
    )
    budgets = campaign_version_days(sat_campaign, calendar).select(
        "hub_campaign_hk", F.col("load_date").alias("score_date"), "daily_budget"
    )
    metrics = (
        shows.drop("lnk_show_hk").distinct()
        .join(first_version, "hub_campaign_hk")
        .withColumn("score_date", F.greatest("_link_day", "_first_version_day"))
        .join(budgets, ["hub_campaign_hk", "score_date"])
        .join(cumulative_counts_by_load(show_details, calendar, latest_detail), ["campaign_id", "event_date", "score_date"], "left")
        .select("campaign_id", "event_date", "_link_day", "score_date", *_metric_columns())
    )
    # The campaign's number is far shorter than its hash key, and every show is shuffled with it.
    return shows.drop("hub_campaign_hk").join(metrics, ["campaign_id", "event_date", "_link_day"]).select(
        "lnk_show_hk",
        calendar.load_time(F.col("score_date")).alias("load_dts"),
        *METRICS,
        F.lit(METRICS_SOURCE).alias("record_source"),
    )


METRICS = ("cpm_calculated", "cpc_calculated", "ctr")


def _metric_columns() -> list[Column]:
    """The metrics from ``daily_budget``, ``impressions`` and ``clicks``; no counts are zero counts."""
    counts = [F.coalesce(F.col(c), F.lit(0)) for c in ("impressions", "clicks")]
    return [c.alias(n) for c, n in zip(kpi_columns(F.col("daily_budget"), *counts), METRICS)]


def score_shows(unscored: DataFrame, counts: DataFrame, open_campaigns: DataFrame, load_dts: Column) -> DataFrame:
    """Metrics rows of one load, for the ``unscored`` shows whose campaign has an open version.

    ``counts`` are the impressions and clicks per campaign and event day stored so far.
    """
    day = F.to_date("event_timestamp").alias("event_date")
    days = unscored.select("hub_campaign_hk", "campaign_id", day).distinct()
    metrics = (
        days.join(open_campaigns.select("hub_campaign_hk", "daily_budget"), "hub_campaign_hk")
        .join(counts, ["campaign_id", "event_date"], "left")
        .select("hub_campaign_hk", "event_date", *_metric_columns())
    )
    shows = unscored.select("lnk_show_hk", "hub_campaign_hk", day)
    return shows.join(metrics, ["hub_campaign_hk", "event_date"]).select(
        "lnk_show_hk", load_dts.alias("load_dts"), *METRICS, F.lit(METRICS_SOURCE).alias("record_source")
    )
