"""Show-level building blocks shared by the advertising reports.

A *show* is one distinct (banner_id, campaign_id, user_id, geo, timestamp)
among cleansed rows: repeats inside a file and re-deliveries in later files
collapse into one. Its attributes come from the copy with the smallest
(src_file, src_line). The collapse is a ``groupBy`` with ``min`` over a
struct, which Spark pre-aggregates on the map side, so a hot campaign or a bot
user never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.text import city_key, clean_label

SHOW_KEY = ("banner_id", "campaign_id", "user_id", "geo", "timestamp")
SHOW_ATTRIBUTES = ("placement", "device_type", "os", "is_clicked")


def unique_shows(cleansed_shows: DataFrame, keep_null_clicks: bool = False) -> DataFrame:
    """One row per show key with its first copy's attributes.

    Shows whose first copy has a NULL ``is_clicked`` are left out unless
    ``keep_null_clicks``.
    """
    first = F.min(F.struct("src_file", "src_line", *SHOW_ATTRIBUTES)).alias("_first")
    shows = cleansed_shows.groupBy(*SHOW_KEY).agg(first).select(
        *SHOW_KEY, *[F.col(f"_first.{a}").alias(a) for a in SHOW_ATTRIBUTES]
    )
    if not keep_null_clicks:
        shows = shows.filter(F.col("is_clicked").isNotNull())
    return shows


def clicked(col: str = "is_clicked") -> Column:
    return F.col(col) == 1


def click_counts(*group: str | Column) -> list[Column]:
    """Impressions and clicks aggregates."""
    return [
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(clicked()).alias("clicks"),
    ]


def with_ctr(df: DataFrame) -> DataFrame:
    """Adds ``ctr = clicks / impressions`` as a double."""
    return df.withColumn("ctr", F.col("clicks").cast("double") / F.col("impressions"))


def latest_by_provenance(rows: DataFrame, key: str, *cols: str) -> DataFrame:
    """Per key, the columns of the row with the greatest (src_file, src_line)."""
    last = F.max(F.struct("src_file", "src_line", *cols)).alias("_last")
    return rows.groupBy(key).agg(last).select(key, *[F.col(f"_last.{c}").alias(c) for c in cols])


def city_lookup(geos: DataFrame) -> DataFrame:
    """(geo, city) for each distinct raw geo text in ``geos``.

    Unicode normalisation runs in Python, so it is applied to distinct texts
    only; the mapping is then joined back (broadcast by adaptive execution when
    it is small).
    """
    return geos.select("geo").distinct().select("geo", city_key(F.col("geo")).alias("city"))


def label_or_unknown(col: Column) -> Column:
    """Trimmed, lower-cased label; 'unknown' when NULL or empty."""
    label = clean_label(col)
    return F.when(label.isNull() | (label == ""), F.lit("unknown")).otherwise(label)
