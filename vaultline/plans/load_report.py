"""Quality checks of a stored vault as it stood at the end of each load.

Every check is a number that loads raise or lower: rows added, versions opened
and closed, child rows that come before their parent. One aggregate per check
gives these changes by load date; running sums over the dates, a few rows per
check, give the report of all loads at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.operators.vault import ghost
from vaultline.plans import model

#: Checked relations: name, child table, its key, parent table, its key.
ORPHANS = (
    ("show_user", "lnk_show", "hub_user_hk", "hub_user", "hub_user_hk"),
    ("show_banner", "lnk_show", "hub_banner_hk", "hub_banner", "hub_banner_hk"),
    ("sat_user_hub", "sat_user", "hub_user_hk", "hub_user", "hub_user_hk"),
    ("show_detail_link", "sat_show_detail", "lnk_show_hk", "lnk_show", "lnk_show_hk"),
)
OPEN_VERSIONS = tuple(s.name for s in model.HISTORY_SATELLITES)

Table = Callable[[str], DataFrame]


def _changes(name: str, rows: DataFrame, day: Column, change: Column, added: Column | None = None) -> DataFrame:
    sums = rows.groupBy(F.to_date(day).alias("load_date")).agg(F.sum(change).alias("change"))
    return sums.select("load_date", F.lit(name).alias("check_name"), "change", (added if added is not None else F.lit(None).cast("bigint")).alias("added"))


def _orphan_changes(name: str, child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """An orphan appears with its row and ends with the load that brings its parent, if one does.

    Rows are counted by key before the join, so a key with very many rows is one row there.
    """
    children = child.groupBy(F.col(child_key).alias("_key"), "load_dts").agg(F.count(F.lit(1)).alias("n"))
    parents = parent.groupBy(F.col(parent_key).alias("_key")).agg(F.min("load_dts").alias("_since"))
    late = children.join(parents, "_key", "left").filter(F.col("_since").isNull() | (F.col("_since") > F.col("load_dts")))
    begins, ends = F.struct(F.col("load_dts").alias("at"), F.col("n")), F.struct(F.col("_since").alias("at"), (-F.col("n")).alias("n"))
    events = late.select(F.explode(F.array(begins, ends)).alias("e")).filter("e.at is not null")
    return _changes(name, events, F.col("e.at"), F.col("e.n"))


def _open_changes(name: str, history: DataFrame) -> DataFrame:
    begins, ends = F.struct(F.col("load_dts").alias("at"), F.lit(1).alias("n")), F.struct(F.col("load_end_dts").alias("at"), F.lit(-1).alias("n"))
    events = history.select(F.explode(F.array(begins, ends)).alias("e")).filter(F.col("e.at") < ghost())
    return _changes(f"open_{name}", events, F.col("e.at"), F.col("e.n"))


def load_report(table: Table, first: dt.date, last: dt.date) -> DataFrame:
    """``load_date, check_name, value, added, is_issue``: 25 rows for each load date from ``first`` to ``last``.

    ``value`` is a table's rows (an issue if none), a relation's orphans (an
    issue if any), a satellite's open versions, or for ``verdict`` the issues
    among the others. ``added`` are the rows that the load stored in a table.
    """
    parts = [_changes(t, table(t), F.col("load_dts"), F.lit(1), F.col("change")) for t in model.VAULT_TABLES]
    parts += [_orphan_changes(name, table(c), ck, table(p), pk) for name, c, ck, p, pk in ORPHANS]
    parts += [_open_changes(t, table(t)) for t in OPEN_VERSIONS]
    changes = reduce(DataFrame.unionByName, parts)

    names = [*model.VAULT_TABLES, *(o[0] for o in ORPHANS), *(f"open_{t}" for t in OPEN_VERSIONS)]
    spark = changes.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("load_date"))
    grid = days.select("load_date", F.explode(F.array(*map(F.lit, names))).alias("check_name"), F.lit(0).cast("bigint").alias("change"), F.lit(None).cast("bigint").alias("added"))
    so_far = Window.partitionBy("check_name").orderBy("load_date")
    is_table, is_orphans = F.col("check_name").isin(*model.VAULT_TABLES), F.col("check_name").isin(*(o[0] for o in ORPHANS))
    checks = (
        changes.unionByName(grid)
        .groupBy("check_name", "load_date").agg(F.sum("change").alias("change"), F.sum("added").alias("added"))
        .withColumn("value", F.sum("change").over(so_far))
        .filter(F.col("load_date").between(F.lit(first), F.lit(last)))
        .withColumn("added", F.when(is_table, F.coalesce("added", F.lit(0))))
        .withColumn("is_issue", F.when(is_table, F.col("value") == 0).when(is_orphans, F.col("value") > 0).otherwise(F.lit(False)))
    )
    # The verdict's rows come out of the same pass as an extra line per date.
    marked = checks.select("load_date", F.struct("check_name", "value", "added", "is_issue").alias("_row"))
    per_day = marked.groupBy("load_date").agg(F.collect_list("_row").alias("_rows"), F.count_if("_row.is_issue").alias("_issues"))
    verdict = F.struct(
        F.lit("verdict").alias("check_name"), F.col("_issues").alias("value"), F.lit(None).cast("bigint").alias("added"), (F.col("_issues") > 0).alias("is_issue")
    )
    return per_day.select("load_date", F.explode(F.array_append("_rows", verdict)).alias("_row")).select("load_date", "_row.*")
