"""Quality report and constraint audits over a stored vault with every delivery loaded.

The report (row counts, orphans, open versions, verdict) follows the nightly
checks; the audits re-check the declared primary keys, business keys, foreign
keys and column rules that a relational warehouse would enforce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import quality as q
from vaultline.operators.quality import ColumnRule
from vaultline.operators.vault import current_rows
from vaultline.plans import model
from vaultline.plans.load_report import ORPHANS, Table
from vaultline.plans.pipeline import stored_vault

INT32 = (-(2**31), 2**31 - 1)

# Primary and business keys of every vault table, in key order.
UNIQUE_KEYS = (
    ("hub_user", ("hub_user_hk",)), ("hub_user", ("user_id",)),
    ("hub_banner", ("hub_banner_hk",)), ("hub_banner", ("banner_id",)),
    ("hub_campaign", ("hub_campaign_hk",)), ("hub_campaign", ("campaign_id",)),
    ("hub_geo", ("hub_geo_hk",)), ("hub_geo", ("country", "region", "city")),
    ("hub_session", ("hub_session_hk",)), ("hub_session", ("user_id", "session_start")),
    ("lnk_show", ("lnk_show_hk",)),
    ("lnk_install", ("lnk_install_hk",)),
    ("lnk_action", ("lnk_action_hk",)),
    ("lnk_banner_campaign", ("lnk_banner_campaign_hk",)),
    ("sat_user", ("hub_user_hk", "load_dts")),
    ("sat_banner", ("hub_banner_hk", "load_dts")),
    ("sat_campaign", ("hub_campaign_hk", "load_dts")),
    ("sat_show_detail", ("lnk_show_hk", "load_dts")),
    ("sat_install_detail", ("lnk_install_hk", "load_dts")),
    ("sat_action_detail", ("lnk_action_hk", "load_dts")),
    ("sat_eff_banner_campaign", ("lnk_banner_campaign_hk", "load_dts")),
    ("bsat_show_metrics", ("lnk_show_hk", "load_dts")),
    ("bsat_show_metrics", ("lnk_show_hk",)),
)

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("lnk_show", "hub_banner_hk", "hub_banner", "hub_banner_hk"),
    ("lnk_show", "hub_campaign_hk", "hub_campaign", "hub_campaign_hk"),
    ("lnk_show", "hub_user_hk", "hub_user", "hub_user_hk"),
    ("lnk_show", "hub_geo_hk", "hub_geo", "hub_geo_hk"),
    ("lnk_install", "hub_user_hk", "hub_user", "hub_user_hk"),
    ("lnk_install", "hub_banner_hk", "hub_banner", "hub_banner_hk"),
    ("lnk_action", "hub_user_hk", "hub_user", "hub_user_hk"),
    ("lnk_action", "hub_session_hk", "hub_session", "hub_session_hk"),
    ("lnk_banner_campaign", "hub_banner_hk", "hub_banner", "hub_banner_hk"),
    ("lnk_banner_campaign", "hub_campaign_hk", "hub_campaign", "hub_campaign_hk"),
    ("sat_user", "hub_user_hk", "hub_user", "hub_user_hk"),
    ("sat_banner", "hub_banner_hk", "hub_banner", "hub_banner_hk"),
    ("sat_campaign", "hub_campaign_hk", "hub_campaign", "hub_campaign_hk"),
    ("sat_show_detail", "lnk_show_hk", "lnk_show", "lnk_show_hk"),
    ("sat_install_detail", "lnk_install_hk", "lnk_install", "lnk_install_hk"),
    ("sat_action_detail", "lnk_action_hk", "lnk_action", "lnk_action_hk"),
    ("sat_eff_banner_campaign", "lnk_banner_campaign_hk", "lnk_banner_campaign", "lnk_banner_campaign_hk"),
    ("bsat_show_metrics", "lnk_show_hk", "lnk_show", "lnk_show_hk"),
)


# Columns that may be empty; every other column of the stored tables is required.
OPTIONAL = {
    "lnk_install": {"hub_banner_hk"},
    "sat_user": {"segment", "tariff", "date_create", "date_end"},
    "sat_banner": {"creative_type", "message", "size", "target_audience_segment"},
    "sat_campaign": {"daily_budget", "total_budget", "start_date", "end_date", "status"},
    "sat_show_detail": {"placement", "device_type", "os"},
    "sat_install_detail": {"source"},
    "sat_action_detail": {"action_type", "action_detail"},
    "bsat_show_metrics": {"cpm_calculated", "cpc_calculated", "ctr"},
}


def required_rules(table: str, columns: list[str]) -> tuple[ColumnRule, ...]:
    """A rule for every column of a vault table that must have a value."""
    return tuple(ColumnRule(c, "not_null") for c in columns if c not in OPTIONAL.get(table, ()))


def _rules(*specs) -> tuple[ColumnRule, ...]:
    return tuple(ColumnRule(*s) for s in specs)


# Declared widths, required values and ranges of staged columns.
STAGING_RULES = {
    "banner_shows": _rules(
        ("placement", "max_length", None, 20), ("device_type", "max_length", None, 20),
        ("os", "max_length", None, 10), ("geo", "max_length", None, 100),
        ("is_clicked", "range", 0, 1),
    ),
    "banner_actions": _rules(("actions", "max_length", None, 50)),
    "app_installs": _rules(
        ("user_id", "not_null"), ("install_timestamp", "not_null"), ("source", "not_null"),
        ("source", "max_length", None, 20),
    ),
    "ad_users": _rules(("segment", "max_length", None, 20), ("tariff", "max_length", None, 20)),
    "ad_banners": _rules(
        ("creative_type", "max_length", None, 20), ("message", "max_length", None, 50),
        ("size", "max_length", None, 20), ("target_audience_segment", "max_length", None, 20),
    ),
    "ad_campaigns": _rules(
        ("campaign_id", "not_null"), ("daily_budget", "not_null"),
        ("start_date", "not_null"), ("end_date", "not_null"),
    ),
}


def _hash_rules(*cols: str) -> list[tuple]:
    return [(c, "length", None, 32) for c in cols]


# Declared widths, required values and ranges of vault columns.
VAULT_RULES = {
    "hub_user": _rules(*_hash_rules("hub_user_hk"), ("user_id", "range", *INT32)),
    "hub_banner": _rules(*_hash_rules("hub_banner_hk")),
    "hub_campaign": _rules(*_hash_rules("hub_campaign_hk")),
    "hub_geo": _rules(
        *_hash_rules("hub_geo_hk"), ("country", "max_length", None, 255),
        ("region", "max_length", None, 255), ("city", "max_length", None, 255),
    ),
    "hub_session": _rules(*_hash_rules("hub_session_hk"), ("user_id", "range", *INT32)),
    "lnk_show": _rules(*_hash_rules("lnk_show_hk", "hub_banner_hk", "hub_campaign_hk", "hub_user_hk", "hub_geo_hk")),
    "lnk_install": _rules(*_hash_rules("lnk_install_hk", "hub_user_hk", "hub_banner_hk")),
    "lnk_action": _rules(*_hash_rules("lnk_action_hk", "hub_user_hk", "hub_session_hk")),
    "lnk_banner_campaign": _rules(*_hash_rules("lnk_banner_campaign_hk", "hub_banner_hk", "hub_campaign_hk")),
    "sat_user": _rules(
        *_hash_rules("hub_user_hk", "hash_diff"), ("segment", "max_length", None, 100),
        ("tariff", "max_length", None, 100),
    ),
    "sat_banner": _rules(
        *_hash_rules("hub_banner_hk", "hash_diff"), ("creative_type", "max_length", None, 50),
        ("message", "max_length", None, 500), ("size", "max_length", None, 20),
        ("target_audience_segment", "max_length", None, 100),
    ),
    "sat_campaign": _rules(*_hash_rules("hub_campaign_hk", "hash_diff"), ("status", "max_length", None, 20)),
    "sat_show_detail": _rules(
        *_hash_rules("lnk_show_hk", "hash_diff"), ("placement", "max_length", None, 50),
        ("device_type", "max_length", None, 50), ("os", "max_length", None, 50),
    ),
    "sat_install_detail": _rules(*_hash_rules("lnk_install_hk", "hash_diff"), ("source", "max_length", None, 50)),
    "sat_action_detail": _rules(
        *_hash_rules("lnk_action_hk", "hash_diff"), ("action_type", "max_length", None, 100),
        ("action_detail", "max_length", None, 500),
    ),
    "sat_eff_banner_campaign": _rules(*_hash_rules("lnk_banner_campaign_hk")),
    "bsat_show_metrics": _rules(*_hash_rules("lnk_show_hk")),
}


def _vault(spark: SparkSession, root: str) -> Table:
    return stored_vault(spark, root)[0].table


def row_counts(table: Table) -> DataFrame:
    return q.union_all(q.row_count(t, table(t)) for t in model.VAULT_TABLES)


def orphans(table: Table) -> DataFrame:
    return q.union_all(q.orphan_count(name, table(child), ck, table(parent), pk) for name, child, ck, parent, pk in ORPHANS)


def unique_keys(table: Table) -> DataFrame:
    return q.union_all(q.duplicate_keys(t, table(t), keys) for t, keys in UNIQUE_KEYS)


def dq_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows in each of the seventeen vault tables; an empty table is an issue."""
    return row_counts(_vault(spark, root))


def dq_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Child rows without a parent for the four checked relations."""
    return orphans(_vault(spark, root))


def dq_current_counts(spark: SparkSession, root: str) -> DataFrame:
    """Open versions in each history-keeping satellite (informational)."""
    table = _vault(spark, root)
    return q.union_all(
        current_rows(table(s.name)).agg(F.count(F.lit(1)).alias("open_rows")).select(
            F.lit(s.name).alias("table_name"), "open_rows"
        )
        for s in model.HISTORY_SATELLITES
    )


def dq_verdict(spark: SparkSession, root: str) -> DataFrame:
    """'passed' without findings, else 'passed_with_warnings'; never fails the run."""
    table = _vault(spark, root)
    flags = row_counts(table).select("is_issue").unionByName(orphans(table).select("is_issue"))
    return flags.agg(F.count_if("is_issue").alias("issues")).select(
        "issues",
        F.when(F.col("issues") == 0, F.lit("passed")).otherwise(F.lit("passed_with_warnings")).alias("verdict"),
    )


def audit_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate values of every primary and business key of the vault."""
    return unique_keys(_vault(spark, root))


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per declared foreign key, child rows whose non-NULL key has no parent."""
    return foreign_keys(_vault(spark, root))


def foreign_keys(table: Table) -> DataFrame:
    parts = [
        q.orphan_count(f"{child}.{ck}->{parent}.{pk}", table(child), ck, table(parent), pk, null_is_orphan=False)
        .select(
            F.lit(child).alias("child_table"),
            F.lit(ck).alias("child_column"),
            F.lit(parent).alias("parent_table"),
            F.lit(pk).alias("parent_column"),
            "orphans",
            "is_issue",
        )
        for child, ck, parent, pk in FOREIGN_KEYS
    ]
    return q.union_all(parts)


def audit_columns(spark: SparkSession, root: str) -> DataFrame:
    """Violations of declared required values, lengths and ranges, per rule.

    Covers the staged feeds of every delivery and the loaded vault tables.
    """
    return column_rules(_vault(spark, root))


def column_rules(table: Table) -> DataFrame:
    staged = [q.column_violations("staging", t, table(f"staging/{t}").filter("_reject is null"), rules) for t, rules in STAGING_RULES.items()]
    stored = []
    for name, rules in VAULT_RULES.items():
        rows = table(name)
        stored.append(q.column_violations("vault", name, rows, required_rules(name, rows.columns) + rules))
    return q.union_all(staged + stored)
