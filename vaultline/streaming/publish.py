"""Turn delivered feed rows into topic messages, as the producer publishes them.

Each row becomes one flat JSON object of strings: every business column under
its table name (NULL written as ''), plus ``_source`` set to the file stem,
which is also the message key. Keying by stem sends one feed to one topic
partition, as the consumer expects.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.session import run_dir
from vaultline.sources import feeds as fd
from vaultline.streaming.routing import SOURCE_KEY


def feed_messages(raw: DataFrame, feed: fd.Feed) -> DataFrame:
    """(src_file, src_line, msg_key, msg_value) for every row of one feed."""
    stem = fd.file_stem(F.col("src_file"))
    body = F.struct(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in feed.names],
        stem.alias(SOURCE_KEY),
    )
    return raw.select(
        *fd.PROVENANCE,
        stem.alias("msg_key"),
        F.to_json(body).alias("msg_value"),
    )


def publish(messages: DataFrame, path: str | None = None, kafka: Mapping[str, str] | None = None) -> None:
    """Publish messages, the file stem as key and the JSON object as value.

    ``kafka`` holds writer options (``kafka.bootstrap.servers``, ``topic``).
    Otherwise ``path`` is a topic kept as a folder of Parquet message files,
    partitioned by key, to which a file of new messages is added.
    """
    if kafka:
        pairs = messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        pairs.write.format("kafka").options(**dict(kafka)).save()
    else:
        messages.write.mode("append").partitionBy("msg_key").parquet(path)


def publish_feed_messages(spark: SparkSession, root: str) -> DataFrame:
    """One message per delivered row of the six feeds, as found in the topic after publishing."""
    topic = f"{run_dir(spark, 'published')}/topic"
    for feed in fd.FEEDS:
        publish(feed_messages(fd.read_feed(spark, root, feed), feed), topic)
    return spark.read.parquet(topic).select(*fd.PROVENANCE, "msg_key", "msg_value")
