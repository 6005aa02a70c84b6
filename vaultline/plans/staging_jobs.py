"""Jobs of the landing layers: stage, quarantine and cleanse the six feeds.

Every job takes ``(spark, root)``, where ``root`` holds the delivered feed
tables, and returns a DataFrame. Jobs that persist tables write under a fresh
folder in the shared working folder (``vaultline.session.run_dir``).

Layout, for each feed table ``T``::

    <out>/staging/T/delivery_date=D/part-*.parquet
    <out>/cleansed/T/delivery_date=D/part-*.parquet

Staging scans each feed once and writes accepted and rejected rows in one job.
The rejected ones are the date's quarantine: ``accepted`` is false and
``_reject`` has the first failing column and the reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators.staging import REJECT, cleansed_rows, side_by_side, typed_with_verdict
from vaultline.plans.warehouse import Deliveries
from vaultline.session import run_dir
from vaultline.sources import feeds as fd
from vaultline.sources.csv_files import feed_rows
from vaultline.sources.sinks import DAY, replace_dates


def stage_rows(raw: DataFrame, feed: fd.Feed, out: str, day: str | None = None) -> DataFrame:
    """Type the raw rows of one feed and write accepted and rejected ones; returns both.

    Replaces the rows of ``day``, or of every delivery date without it.
    """
    rows = typed_with_verdict(raw, feed).select(
        "*",
        fd.delivery_date(F.col("src_file")).alias(DAY),
        F.col(REJECT).isNull().alias("accepted"),
    )
    return replace_dates(rows, f"{out}/staging/{feed.table}", day)


def stage_feed(deliveries: Deliveries, feed: fd.Feed, out: str) -> DataFrame:
    """Stage one delivered feed; see ``stage_rows``."""
    return stage_rows(deliveries.raw(feed), feed, out, deliveries.day)


def accepted_rows(staged: DataFrame, feed: fd.Feed) -> DataFrame:
    """The accepted rows of a staged feed, in the staging shape."""
    return staged.filter("accepted").select(*fd.PROVENANCE, *feed.names, "load_ts")


def cleanse_feed(staged: DataFrame, feed: fd.Feed, out: str, day: str | None = None) -> DataFrame:
    """Cleanse one staged feed and replace the same delivery dates of the cleansed table."""
    rows = cleansed_rows(staged.filter("accepted"), feed)
    if day:
        rows = rows.filter(F.col(DAY) == day)
    return replace_dates(rows.select(*fd.PROVENANCE, *feed.names, "load_ts", DAY), f"{out}/cleansed/{feed.table}", day)


def _stage_and_read(spark: SparkSession, root: str, feed: fd.Feed) -> DataFrame:
    return accepted_rows(stage_feed(Deliveries(spark, root), feed, run_dir(spark, "staging")), feed)


def _cleanse_and_read(spark: SparkSession, root: str, feed: fd.Feed) -> DataFrame:
    out = run_dir(spark, "cleansing")
    staged = stage_feed(Deliveries(spark, root), feed, out)
    return cleanse_feed(staged, feed, out).select(*fd.PROVENANCE, *feed.names, "load_ts")


def stage_shows(spark: SparkSession, root: str) -> DataFrame:
    """Typed show rows of every delivery; rejected rows go to the quarantine."""
    return _stage_and_read(spark, root, fd.SHOWS)


def stage_actions(spark: SparkSession, root: str) -> DataFrame:
    """Typed action rows of every delivery."""
    return _stage_and_read(spark, root, fd.ACTIONS)


def stage_installs(spark: SparkSession, root: str) -> DataFrame:
    """Typed install rows; user, time and source are all required."""
    return _stage_and_read(spark, root, fd.INSTALLS)


def stage_users(spark: SparkSession, root: str) -> DataFrame:
    """Typed user snapshots: strict creation date, lenient end date."""
    return _stage_and_read(spark, root, fd.USERS)


def stage_banners(spark: SparkSession, root: str) -> DataFrame:
    """Typed banner snapshots; texts kept exactly as delivered."""
    return _stage_and_read(spark, root, fd.BANNERS)


def stage_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Typed campaign snapshots: day.month.year dates, two-place budgets."""
    return _stage_and_read(spark, root, fd.CAMPAIGNS)


def cleanse_shows(spark: SparkSession, root: str) -> DataFrame:
    """Staged shows with banner, campaign, user, time, geo and os."""
    return _cleanse_and_read(spark, root, fd.SHOWS)


def cleanse_actions(spark: SparkSession, root: str) -> DataFrame:
    """Staged actions with a user and a session start."""
    return _cleanse_and_read(spark, root, fd.ACTIONS)


def cleanse_installs(spark: SparkSession, root: str) -> DataFrame:
    """Staged installs with user, time and source."""
    return _cleanse_and_read(spark, root, fd.INSTALLS)


def cleanse_users(spark: SparkSession, root: str) -> DataFrame:
    """Staged user rows with a user id."""
    return _cleanse_and_read(spark, root, fd.USERS)


def cleanse_banners(spark: SparkSession, root: str) -> DataFrame:
    """Staged banner rows with a banner id."""
    return _cleanse_and_read(spark, root, fd.BANNERS)


def cleanse_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Staged campaign rows with id, budget and both dates."""
    return _cleanse_and_read(spark, root, fd.CAMPAIGNS)


def staging_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered row staging rejects, with the first failing column."""
    d = Deliveries(spark, root)
    return reduce(DataFrame.unionByName, [d.rejected(f) for f in fd.FEEDS])


def load_grid(spark: SparkSession, deliveries: Deliveries) -> DataFrame:
    """One row per (delivery date, feed stem) over the load calendar."""
    cal = deliveries.calendar()
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(cal.first), F.lit(cal.last))).alias(DAY)
    )
    return days.select(DAY, F.explode(F.array(*[F.lit(f.stem) for f in fd.FEEDS])).alias("feed"))


def stage_all(spark: SparkSession, root: str, out: str, day: str | None = None) -> DataFrame:
    """Stage the six feeds (one date or all) and report rows per (date, feed)."""
    deliveries = Deliveries(spark, root, day)
    counts = []
    for feed in fd.FEEDS:
        staged = stage_feed(deliveries, feed, out)
        counts.append(staged.groupBy(DAY, "accepted").count().withColumn("feed", F.lit(feed.stem)))
    per = reduce(DataFrame.unionByName, counts).groupBy(DAY, "feed").agg(
        F.sum("count").alias("rows_read"),
        F.sum(F.when(F.col("accepted"), F.col("count")).otherwise(0)).alias("rows_staged"),
    )
    grid = load_grid(spark, Deliveries(spark, root))
    if day:
        grid = grid.filter(F.col(DAY) == F.lit(day).cast("date"))
    report = grid.join(per, [DAY, "feed"], "left").select(
        DAY,
        "feed",
        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce("rows_staged", F.lit(0)).cast("bigint").alias("rows_staged"),
    )
    return report.withColumn(
        "rows_rejected", F.col("rows_read") - F.col("rows_staged")
    )


def cleanse_all(spark: SparkSession, root: str, out: str, day: str | None = None) -> DataFrame:
    """Stage and cleanse the six feeds and report rows per (date, feed)."""
    deliveries = Deliveries(spark, root, day)
    counts = []
    for feed in fd.FEEDS:
        staged = stage_feed(deliveries, feed, out)
        kept = cleanse_feed(staged, feed, out, day).groupBy(DAY).agg(F.count(F.lit(1)).alias("kept"))
        counts.append(staged.filter("accepted").groupBy(DAY).count().join(kept, DAY, "left").withColumn("feed", F.lit(feed.stem)))
    per = reduce(DataFrame.unionByName, counts)
    grid = load_grid(spark, Deliveries(spark, root))
    if day:
        grid = grid.filter(F.col(DAY) == F.lit(day).cast("date"))
    report = grid.join(per, [DAY, "feed"], "left").select(
        DAY,
        "feed",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("rows_staged"),
        F.coalesce("kept", F.lit(0)).cast("bigint").alias("rows_cleansed"),
    )
    return report.withColumn("rows_dropped", F.col("rows_staged") - F.col("rows_cleansed"))


def run_staging(spark: SparkSession, root: str) -> DataFrame:
    """Stage every delivery date and report rows read, staged and rejected."""
    return stage_all(spark, root, run_dir(spark, "staging"))


def run_cleansing(spark: SparkSession, root: str) -> DataFrame:
    """Cleanse every delivery date and report rows staged, kept and dropped."""
    return cleanse_all(spark, root, run_dir(spark, "cleansing"))


def scan_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered row tagged with file stem, delivery date, shard and filled fields."""
    parts = []
    for feed in fd.FEEDS:
        raw = fd.read_feed(spark, root, feed)
        filled = reduce(
            lambda a, b: a + b,
            [F.col(c).isNotNull().cast("int") for c in feed.names],
        )
        parts.append(
            raw.select(
                *fd.PROVENANCE,
                fd.file_stem(F.col("src_file")).alias("source"),
                fd.delivery_date(F.col("src_file")).alias(DAY),
                fd.shard(F.col("src_file")).alias("shard"),
                filled.alias("field_count"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def repeated_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that repeat an earlier row of the same feed, within or across files.

    Rows are grouped by all business columns (NULL equals NULL). In each group
    the earliest row by (src_file, src_line) is the original; every other row
    is a repeat, of the same file when it shares the original's file. Grouping
    with partial aggregation keeps a hot repeated row to one row per partition:
    per (group, file) first the count and first line, then per group.
    """
    parts = []
    for feed in fd.FEEDS:
        raw = fd.read_feed(spark, root, feed)
        key = F.struct(*feed.names).alias("_row")
        per_file = raw.groupBy(key, "src_file").agg(F.count(F.lit(1)).alias("n"))
        per_row = per_file.groupBy("_row").agg(
            F.sum("n").alias("n"),
            F.min_by("n", "src_file").alias("n_first_file"),
        )
        parts.append(
            per_row.agg(
                F.sum("n").alias("rows"),
                F.sum(F.col("n_first_file") - 1).alias("repeats_same_file"),
                F.sum(F.col("n") - F.col("n_first_file")).alias("repeats_other_file"),
            ).select(F.lit(feed.stem).alias("feed"), "*")
        )
    return reduce(DataFrame.unionByName, parts).select(
        "feed",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("repeats_same_file", F.lit(0)).cast("bigint").alias("repeats_same_file"),
        F.coalesce("repeats_other_file", F.lit(0)).cast("bigint").alias("repeats_other_file"),
    )


def late_show_report(spark: SparkSession, root: str) -> DataFrame:
    """Show rows by delivery date and lag (delivery date minus event day)."""
    staged = Deliveries(spark, root).staged(fd.SHOWS).filter(F.col("timestamp").isNotNull())
    day = fd.delivery_date(F.col("src_file"))
    return (
        staged.select(
            day.alias(DAY),
            F.datediff(day, F.to_date("timestamp")).alias("lag_days"),
        )
        .groupBy(DAY, "lag_days")
        .agg(F.count(F.lit(1)).alias("show_rows"))
    )


def staging_quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per delivery date, feed, failing column and reason.

    A daily view of feed quality: a new format or a broken export shows up
    as a jump in one (feed, column, reason) line.
    """
    rejects = staging_rejects(spark, root)
    return rejects.groupBy(
        fd.delivery_date(F.col("src_file")).alias(DAY), "feed", "column_name", "reason"
    ).agg(F.count(F.lit(1)).alias("rejected_rows"))


def stage_csv_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of delivered CSV files of all six feeds, bound by each file's own header.

    Writes a staging table per feed, like the jobs over the feed tables.
    """
    lines, out = fd.read_table(spark, root, "csv_lines"), run_dir(spark, "staging")
    staged = {f.stem: accepted_rows(stage_rows(feed_rows(lines, f), f, out), f) for f in fd.FEEDS}
    return side_by_side(staged, fd.PROVENANCE, "load_ts")
