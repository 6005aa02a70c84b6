"""The banner-advertising vault model: which hubs, links and satellites exist.

The specs here are data, interpreted by the generic operators in
``vaultline.operators.vault``. Key recipes:

* ``hub_user_hk = KEY(user_id)``, ``hub_banner_hk = KEY(banner_id)``,
  ``hub_campaign_hk = KEY(campaign_id)``;
* ``hub_geo_hk = KEY('Россия', geo, geo)``: country is a constant, region and
  city are the raw geo text;
* ``hub_session_hk = lnk_action_hk = KEY(user_id, session_start)``;
* ``lnk_show_hk = KEY(banner_id, campaign_id, user_id, geo, timestamp)``;
* ``lnk_install_hk = KEY(user_id, install_timestamp)``;
* ``lnk_banner_campaign_hk = KEY(banner_id, campaign_id)``.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from vaultline.functions.hashing import hash_key, ts_text
from vaultline.operators.vault import DetailSatellite, HistorySatellite, KeyedTable

# Country written into every geography hub row.
COUNTRY = "Россия"


def _txt(name: str):
    return F.col(name).cast("string")


def _key(name: str):
    return hash_key(_txt(name))


def _geo_parts():
    return (F.lit(COUNTRY), F.col("geo"), F.col("geo"))


def _session_parts():
    return (_txt("user_id"), ts_text(F.col("session_start")))


HUB_USER = KeyedTable(
    "hub_user", "hub_user_hk", ("user_id",), lambda: (_txt("user_id"),),
    output=("hub_user_hk", "user_id", "load_dts", "record_source"),
)
HUB_BANNER = KeyedTable(
    "hub_banner", "hub_banner_hk", ("banner_id",), lambda: (_txt("banner_id"),),
    output=("hub_banner_hk", "banner_id", "load_dts", "record_source"),
)
HUB_CAMPAIGN = KeyedTable(
    "hub_campaign", "hub_campaign_hk", ("campaign_id",), lambda: (_txt("campaign_id"),),
    output=("hub_campaign_hk", "campaign_id", "load_dts", "record_source"),
)
HUB_GEO = KeyedTable(
    "hub_geo", "hub_geo_hk", ("geo",), lambda: _geo_parts(),
    derived=lambda: (("country", F.lit(COUNTRY)), ("region", F.col("geo")), ("city", F.col("geo"))),
    output=("hub_geo_hk", "country", "region", "city", "load_dts", "record_source"),
)
HUB_SESSION = KeyedTable(
    "hub_session", "hub_session_hk", ("user_id", "session_start"),
    lambda: _session_parts(),
    output=("hub_session_hk", "user_id", "session_start", "load_dts", "record_source"),
)

LNK_SHOW = KeyedTable(
    "lnk_show", "lnk_show_hk", ("banner_id", "campaign_id", "user_id", "geo", "timestamp"),
    lambda: (
        _txt("banner_id"), _txt("campaign_id"), _txt("user_id"), F.col("geo"),
        ts_text(F.col("timestamp")),
    ),
    derived=lambda: (
        ("hub_banner_hk", _key("banner_id")),
        ("hub_campaign_hk", _key("campaign_id")),
        ("hub_user_hk", _key("user_id")),
        ("hub_geo_hk", hash_key(*_geo_parts())),
        ("event_timestamp", F.col("timestamp")),
    ),
    output=(
        "lnk_show_hk", "hub_banner_hk", "hub_campaign_hk", "hub_user_hk", "hub_geo_hk",
        "event_timestamp", "load_dts", "record_source",
    ),
    carry=("campaign_id",),
)
LNK_INSTALL = KeyedTable(
    "lnk_install", "lnk_install_hk", ("user_id", "install_timestamp"),
    lambda: (_txt("user_id"), ts_text(F.col("install_timestamp"))),
    derived=lambda: (
        ("hub_user_hk", _key("user_id")),
        # Installs carry no banner, so there is no attribution.
        ("hub_banner_hk", F.lit(None).cast("string")),
    ),
    output=(
        "lnk_install_hk", "hub_user_hk", "hub_banner_hk", "install_timestamp",
        "load_dts", "record_source",
    ),
)
LNK_ACTION = KeyedTable(
    "lnk_action", "lnk_action_hk", ("user_id", "session_start"),
    lambda: _session_parts(),
    derived=lambda: (
        ("hub_user_hk", _key("user_id")),
        ("hub_session_hk", hash_key(*_session_parts())),
    ),
    output=("lnk_action_hk", "hub_user_hk", "hub_session_hk", "load_dts", "record_source"),
)
LNK_BANNER_CAMPAIGN = KeyedTable(
    "lnk_banner_campaign", "lnk_banner_campaign_hk", ("banner_id", "campaign_id"),
    lambda: (_txt("banner_id"), _txt("campaign_id")),
    derived=lambda: (("hub_banner_hk", _key("banner_id")), ("hub_campaign_hk", _key("campaign_id"))),
    output=("lnk_banner_campaign_hk", "hub_banner_hk", "hub_campaign_hk", "load_dts", "record_source"),
)


def _date_txt(name: str):
    return F.date_format(F.col(name), "yyyy-MM-dd")


SAT_USER = HistorySatellite(
    "sat_user", "user_id", "hub_user_hk",
    ("segment", "tariff", "date_create", "date_end"),
    lambda: (F.col("segment"), F.col("tariff"), _date_txt("date_create"), _date_txt("date_end")),
    on_insert=lambda: (("is_active", F.col("date_end").isNull()),),
    output=(
        "hub_user_hk", "load_dts", "load_end_dts", "segment", "tariff", "date_create",
        "date_end", "is_active", "hash_diff", "record_source", "user_id",
    ),
)
SAT_BANNER = HistorySatellite(
    "sat_banner", "banner_id", "hub_banner_hk",
    ("creative_type", "message", "size", "target_audience_segment"),
    lambda: (F.col("creative_type"), F.col("message"), F.col("size"), F.col("target_audience_segment")),
    output=(
        "hub_banner_hk", "load_dts", "load_end_dts", "creative_type", "message", "size",
        "target_audience_segment", "hash_diff", "record_source", "banner_id",
    ),
)


def campaign_status(start, end, day):
    """'active' within the dates (inclusive), 'completed' after, else 'draft'."""
    return (
        F.when((start <= day) & (day <= end), F.lit("active"))
        .when(day > end, F.lit("completed"))
        .otherwise(F.lit("draft"))
    )


def total_budget(daily, start, end):
    """Daily budget times the inclusive day count, as decimal(15,2); NULL when it doesn't fit."""
    days = (F.datediff(end, start) + 1).cast("decimal(10,0)")
    return (daily * days).try_cast("decimal(15,2)")


SAT_CAMPAIGN = HistorySatellite(
    "sat_campaign", "campaign_id", "hub_campaign_hk",
    ("daily_budget", "start_date", "end_date"),
    lambda: (_txt("daily_budget"), _date_txt("start_date"), _date_txt("end_date")),
    on_insert=lambda: (
        ("total_budget", total_budget(F.col("daily_budget"), F.col("start_date"), F.col("end_date"))),
        ("status", campaign_status(F.col("start_date"), F.col("end_date"), F.to_date("load_dts"))),
    ),
    output=(
        "hub_campaign_hk", "load_dts", "load_end_dts", "daily_budget", "total_budget",
        "start_date", "end_date", "status", "hash_diff", "record_source", "campaign_id",
    ),
)

SAT_SHOW_DETAIL = DetailSatellite(
    "sat_show_detail", LNK_SHOW,
    ("placement", "device_type", "os", "is_clicked"),
    lambda: (F.col("placement"), F.col("device_type"), F.col("os"), _txt("is_clicked")),
    # Stored as a flag: only the value 1 means clicked.
    values=lambda: (("is_clicked", F.col("is_clicked") == 1),),
    carry=("campaign_id", "timestamp"),
    output=("lnk_show_hk", "load_dts", "placement", "device_type", "os", "is_clicked", "hash_diff", "record_source"),
)
SAT_INSTALL_DETAIL = DetailSatellite(
    "sat_install_detail", LNK_INSTALL,
    ("source",), lambda: (F.col("source"),),
    output=("lnk_install_hk", "load_dts", "source", "hash_diff", "record_source"),
)
SAT_ACTION_DETAIL = DetailSatellite(
    "sat_action_detail", LNK_ACTION,
    ("actions",), lambda: (F.col("actions"),),
    values=lambda: (("action_type", F.col("actions")), ("action_detail", F.lit(None).cast("string"))),
    output=("lnk_action_hk", "load_dts", "action_type", "action_detail", "hash_diff", "record_source"),
)

HUBS = (HUB_USER, HUB_BANNER, HUB_CAMPAIGN, HUB_GEO, HUB_SESSION)
LINKS = (LNK_SHOW, LNK_INSTALL, LNK_ACTION, LNK_BANNER_CAMPAIGN)
HISTORY_SATELLITES = (SAT_USER, SAT_BANNER, SAT_CAMPAIGN)
DETAIL_SATELLITES = (SAT_SHOW_DETAIL, SAT_INSTALL_DETAIL, SAT_ACTION_DETAIL)

VAULT_TABLES = (
    "hub_user", "hub_banner", "hub_campaign", "hub_geo", "hub_session",
    "lnk_show", "lnk_install", "lnk_action", "lnk_banner_campaign",
    "sat_user", "sat_banner", "sat_campaign",
    "sat_show_detail", "sat_install_detail", "sat_action_detail",
    "sat_eff_banner_campaign", "bsat_show_metrics",
)
