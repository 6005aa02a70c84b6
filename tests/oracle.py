"""Compare a Spark query with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from vaultline.plans import audience_jobs, models, pipeline, quality_jobs, report_jobs, staging_jobs, vault_jobs
from vaultline.streaming import landing, publish

JOB_MODULES = (
    report_jobs, audience_jobs, staging_jobs, vault_jobs, quality_jobs, landing, publish, models, pipeline,
)

TABLES = (
    "banner_shows", "banner_actions", "app_installs", "ad_users", "ad_banners",
    "ad_campaigns", "topic_messages",
)


def job(name: str):
    """The library function registered under a query name."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", None) if math.isnan(v) else ("f", round(v, 9))
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize())
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dict):
        return ("m", tuple(sorted(v.items())))
    if isinstance(v, list):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return (type(v).__name__, v)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark, sf_dir: str, name: str, sql: str) -> list[str]:
    """Differences between the Spark query and the SQL (empty when equal)."""
    df = job(name)(spark, sf_dir)
    got_cols = df.columns
    got = normalised(tuple(r) for r in df.collect())
    want_cols, want_rows = duckdb_rows(sf_dir, sql)
    want = normalised(want_rows)
    problems = []
    if got_cols != want_cols:
        problems.append(f"columns {got_cols} != {want_cols}")
    if len(got) != len(want):
        problems.append(f"rows {len(got)} != {len(want)}")
    got_n, want_n = Counter(got), Counter(want)
    missing = list((want_n - got_n).elements())[:3]
    extra = list((got_n - want_n).elements())[:3]
    if missing or extra:
        problems.append(f"missing {missing} extra {extra}")
    return problems
