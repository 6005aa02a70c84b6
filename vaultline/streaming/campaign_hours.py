"""Impressions, clicks and CTR per campaign and hour, kept up to date from the topic.

The counts are streaming state in the query's checkpoint. There is no
watermark, so a late message still counts in the hour of its show; the state
grows with campaigns and hours, not with messages. After each micro-batch only
the hours that changed are written, to a folder named after the batch: a batch
that is run again overwrites its own changes. The latest change of an hour is
its current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultline.operators.shows import click_counts, with_ctr
from vaultline.session import configure, run_dir
from vaultline.sources.feeds import SHOWS
from vaultline.streaming import routing
from vaultline.streaming.landing import run_stream, topic_table, typed_show_columns

HOUR = ("campaign_id", "hour_start")


def hourly_counts(messages: DataFrame) -> DataFrame:
    """Counts over accepted show messages that have a campaign, a time and a click flag."""
    shows = typed_show_columns(routing.decode(messages).filter(F.col("source") == SHOWS.stem))
    shows = shows.filter("_reject is null").dropna(subset=["campaign_id", "event_ts", "is_clicked"])
    hour = F.timestamp_add("HOUR", F.hour("event_ts"), F.to_date("event_ts").cast("timestamp_ntz"))
    return shows.groupBy("campaign_id", hour.alias("hour_start")).agg(*click_counts())


def count_hours(stream: DataFrame, target: str, checkpoint: str, drain: bool = True) -> StreamingQuery:
    """Keep ``target`` up to date; see the module's description."""

    def publish(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{target}/batch={batch}")

    writer = hourly_counts(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return run_stream(writer.foreachBatch(publish), drain)


def current_hours(spark: SparkSession, target: str) -> DataFrame:
    """The result so far: one row per campaign and hour."""
    changes = spark.read.schema("campaign_id int, hour_start timestamp_ntz, impressions long, clicks long, batch long").parquet(target)
    latest = changes.groupBy(*HOUR).agg(F.max_by(F.struct("impressions", "clicks"), "batch").alias("_now"))
    return with_ctr(latest.select(*HOUR, "_now.*"))


def stream_campaign_hours(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign's impressions, clicks and CTR per hour, from the message topic."""
    configure(spark)
    out = run_dir(spark, "campaign-hours")
    count_hours(topic_table(spark, root), f"{out}/changes", f"{out}/_checkpoint")
    return current_hours(spark, f"{out}/changes")
