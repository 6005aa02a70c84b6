"""Stage all six feeds straight from the message topic.

One stream writes seven tables: a staging table for each feed and the rejected
messages. Each micro-batch writes its part of every table into folders of its
own and then a marker. Readers take only marked batches, so a batch becomes
visible in all tables at once. A batch that is run again after a failure
overwrites its own folders; thus a restart neither loses nor repeats rows.

Layout under the target folder::

    <feed table>/batch=N/    accepted rows, one typed column per field
    rejected/batch=N/        rejected messages with column, reason and value
    _batches/N/              marker of the finished batch N
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vaultline.operators.staging import REJECT, side_by_side, typed_with_verdict
from vaultline.session import configure, run_dir
from vaultline.sources.feeds import FEEDS, Feed
from vaultline.sources.sinks import path_exists
from vaultline.streaming import routing
from vaultline.streaming.landing import run_stream, topic_table

REJECTED = "rejected"


def typed_messages(decoded: DataFrame, feed: Feed) -> DataFrame:
    """The messages of one feed typed by its staging rules, with a ``_reject`` struct."""
    return typed_with_verdict(routing.feed_rows(decoded, feed), feed, (*routing.MESSAGE_KEY, "msg_value"))


def _accepted(typed: DataFrame, feed: Feed) -> DataFrame:
    return typed.filter(F.col(REJECT).isNull()).select(*routing.MESSAGE_KEY, *feed.names)


def _rejected(typed: DataFrame, feed: Feed) -> DataFrame:
    wrong = typed.filter(F.col(REJECT).isNotNull())
    return wrong.select(*routing.MESSAGE_KEY, F.lit(feed.stem).alias("feed"), f"{REJECT}.*", "msg_value")


def write_batch(messages: DataFrame, batch: int, target: str) -> None:
    """Write one micro-batch into all tables, then its marker."""
    decoded = routing.decode(messages).select(*routing.MESSAGE_KEY, "msg_value", "source", "payload").persist()
    try:
        typed = {feed: typed_messages(decoded, feed) for feed in FEEDS}
        for feed, rows in typed.items():
            _accepted(rows, feed).write.mode("overwrite").parquet(f"{target}/{feed.table}/batch={batch}")
        rejected = reduce(DataFrame.unionByName, [_rejected(rows, feed) for feed, rows in typed.items()])
        rejected.write.mode("overwrite").parquet(f"{target}/{REJECTED}/batch={batch}")
    finally:
        decoded.unpersist()
    messages.sparkSession.createDataFrame([(batch,)], "batch long").coalesce(1).write.mode("overwrite").parquet(f"{target}/_batches/{batch}")


def stage_topic(stream: DataFrame, target: str, checkpoint: str, drain: bool = True) -> StreamingQuery:
    """Stage the topic into ``target``; see the module's description."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return run_stream(writer.foreachBatch(lambda messages, batch: write_batch(messages, batch, target)), drain)


def finished_batches(spark: SparkSession, target: str) -> list[int]:
    """The numbers of the batches that are in all tables."""
    if not path_exists(spark, f"{target}/_batches"):
        return []
    return sorted(r["batch"] for r in spark.read.schema("batch long").parquet(f"{target}/_batches/*").collect())


def read_staged(spark: SparkSession, target: str, table: str, schema: StructType) -> DataFrame:
    """One staged table, finished batches only."""
    paths = [f"{target}/{table}/batch={n}" for n in finished_batches(spark, target)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _schema(spark: SparkSession, feed: Feed | None = None) -> StructType:
    """Columns of a feed's table, or of the rejected messages."""
    typed = typed_messages(routing.decode(spark.createDataFrame([], routing.TOPIC_SCHEMA)), feed or FEEDS[0])
    return (_accepted(typed, feed) if feed else _rejected(typed, FEEDS[0])).schema


def staged_feed(spark: SparkSession, target: str, feed: Feed) -> DataFrame:
    """The accepted rows of one feed."""
    return read_staged(spark, target, feed.table, _schema(spark, feed))


def rejected_messages(spark: SparkSession, target: str) -> DataFrame:
    """The rejected messages of all feeds, with the first failing column, the reason and the whole message."""
    return read_staged(spark, target, REJECTED, _schema(spark))


def stage_topic_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of all six feeds from the message topic, in one table."""
    configure(spark)
    out = run_dir(spark, "topic-staging")
    stage_topic(topic_table(spark, root), f"{out}/staging", f"{out}/_checkpoint")
    return side_by_side({f.stem: staged_feed(spark, f"{out}/staging", f) for f in FEEDS}, routing.MESSAGE_KEY)
