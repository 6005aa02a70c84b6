"""Jobs over whole shows: the flat mart, and stored metrics that late rows have overtaken.

The show-sized vault tables are stored in buckets of their common key. Joins
between them then read matching buckets side by side and shuffle nothing.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import business, vault
from vaultline.plans import model
from vaultline.plans.warehouse import Deliveries, Warehouse
from vaultline.session import run_dir

KEY = "lnk_show_hk"


def store_in_buckets(rows: DataFrame, folder: str, name: str, buckets: int) -> DataFrame:
    """Write ``rows`` as ``buckets`` sorted files by show key, registered so that Spark knows their layout."""
    table = f"{name}_{os.path.basename(folder).replace('-', '_')}"
    dealt = rows.repartition(buckets, KEY).write.bucketBy(buckets, KEY).sortBy(KEY)
    dealt.option("compression", "zstd").option("path", f"{folder}/{name}").saveAsTable(table)
    return rows.sparkSession.table(table)


def show_tables(warehouse: Warehouse, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Links, details and metrics of all shows in equal buckets. Links have business keys in place of most hash keys."""
    spark = warehouse.d.spark
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = (KEY, "hub_campaign_hk", "event_timestamp", "load_dts", "record_source")
    whole = replace(model.LNK_SHOW, output=columns, carry=("banner_id", "campaign_id", "user_id", "geo"))
    links = store_in_buckets(vault.keyed_history(whole, warehouse.inputs("lnk_show")), folder, "lnk_show", buckets)
    details = store_in_buckets(warehouse.table("sat_show_detail"), folder, "sat_show_detail", buckets)
    metrics = business.show_metrics_history(links, details, warehouse.table("sat_campaign"), warehouse.calendar)
    return links, details, store_in_buckets(metrics, folder, "bsat_show_metrics", buckets)


def flat_shows(links: DataFrame, details: DataFrame, metrics: DataFrame) -> DataFrame:
    """Each show with its latest details and its metrics; no shuffle if all three are in equal buckets."""
    values = ("placement", "device_type", "os", "is_clicked")
    latest = details.groupBy(KEY).agg(F.max_by(F.struct(*values), "load_dts").alias("_d")).select(KEY, "_d.*")
    scored = metrics.select(KEY, *[F.col(m).alias(n) for m, n in zip(business.METRICS, ("cpm", "cpc", "ctr"))])
    return links.drop("load_dts", "record_source").join(latest, KEY, "left").join(scored, KEY, "left")


def show_mart(spark: SparkSession, root: str) -> DataFrame:
    """One flat row per show with its details, banner, campaign, user and metrics, for dashboards."""
    w, folder = Warehouse(Deliveries(spark, root)), run_dir(spark, "mart")
    rows = flat_shows(*show_tables(w, folder))
    current = lambda name, *columns: vault.current_rows(w.table(name)).select(*columns)
    rows = rows.join(current("sat_banner", "banner_id", "creative_type", "size"), "banner_id", "left")
    rows = rows.join(current("sat_campaign", "campaign_id", "daily_budget", F.col("status").alias("campaign_status")), "campaign_id", "left")
    rows = rows.join(current("sat_user", "user_id", "segment", "tariff"), "user_id", "left")
    text = lambda name: F.when(F.col(name) != "", F.col(name)).alias(name)
    mart = rows.select(
        KEY, "event_timestamp", "banner_id", "campaign_id", "user_id", text("geo"), text("placement"), text("device_type"), text("os"), "is_clicked",
        text("creative_type"), text("size"), "daily_budget", text("campaign_status"), text("segment"), text("tariff"), "cpm", "cpc", "ctr",
    )
    mart.write.option("compression", "zstd").parquet(f"{folder}/show_mart")
    return spark.read.parquet(f"{folder}/show_mart")


def late_show_metrics_drift(spark: SparkSession, root: str) -> DataFrame:
    """Shows whose stored metrics differ from today's, because rows of their campaign-day came later.

    Only campaign-days that got rows after a scoring load are computed again,
    once per load, and then joined to their shows. The budget stays that of
    the scoring load.
    """
    w = Warehouse(Deliveries(spark, root))
    links, details, metrics = show_tables(w, run_dir(spark, "drift"))
    day = F.to_date("event_timestamp").alias("event_date")
    scored = metrics.join(links.select(KEY, "hub_campaign_hk", "campaign_id", day), KEY)

    stored_rows = business.show_detail_facts(details).groupBy("campaign_id", "event_date", "load_dts").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if("is_clicked").alias("clicks")
    )
    final = stored_rows.groupBy("campaign_id", "event_date").agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    loads = scored.select("hub_campaign_hk", "campaign_id", "event_date", "load_dts").distinct()
    after = stored_rows.select("campaign_id", "event_date", F.col("load_dts").alias("_stored"), "impressions")
    late = loads.join(after, ["campaign_id", "event_date"]).filter("_stored > load_dts")
    late = late.groupBy("hub_campaign_hk", "campaign_id", "event_date", "load_dts").agg(F.sum("impressions").alias("later_rows"))

    budgets = business.campaign_version_days(w.table("sat_campaign"), w.calendar)
    budgets = budgets.select("hub_campaign_hk", w.calendar.load_time(F.col("load_date")).alias("load_dts"), "daily_budget")
    again = late.join(final, ["campaign_id", "event_date"]).join(budgets, ["hub_campaign_hk", "load_dts"])
    names = ("cpm", "cpc", "ctr")
    kpis = business.kpi_columns(F.col("daily_budget"), F.col("impressions"), F.col("clicks"))
    again = again.select("campaign_id", "event_date", "load_dts", "later_rows", *[k.alias(f"final_{n}") for k, n in zip(kpis, names)])

    rows = scored.withColumnsRenamed({m: f"stored_{n}" for m, n in zip(business.METRICS, names)}).join(again, ["campaign_id", "event_date", "load_dts"])
    same = F.lit(True)
    for n in names:
        same &= F.col(f"stored_{n}").eqNullSafe(F.col(f"final_{n}"))
    return rows.filter(~same).select(
        KEY, "load_dts", "campaign_id", "event_date", *[f"stored_{n}" for n in names], *[f"final_{n}" for n in names], "later_rows"
    )
