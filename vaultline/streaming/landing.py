"""Structured Streaming jobs over the feed topic.

The topic is read from its earliest offset, either from Kafka or, where no
broker is at hand, from a folder of Parquet message files with the topic's
columns. Every job keeps its progress in a checkpoint folder, so a stopped and
restarted job neither loses nor repeats messages:

* landing uses the Parquet file sink, whose commit log makes each micro-batch
  visible exactly once;
* jobs that write several outputs per batch (typed shows and their rejects)
  use ``foreachBatch`` and write each batch into a folder named after the
  batch id with overwrite, so a replayed batch replaces its own output;
* the running counts are a streaming aggregation whose state lives in the
  checkpoint.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultline.functions import cells
from vaultline.operators.staging import parse_cell
from vaultline.session import configure, run_dir
from vaultline.sources import feeds as fd
from vaultline.streaming import routing

# Micro-batch cadence of a continuously running job.
FLUSH_INTERVAL = "10 seconds"


def topic_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    names: str = "*.parquet",
) -> DataFrame:
    """The topic as a streaming DataFrame with the topic's five columns.

    ``kafka`` holds reader options (``kafka.bootstrap.servers``, ``subscribe``,
    ``maxOffsetsPerTrigger``...); reading starts at the earliest offset.
    Otherwise ``path`` is a folder of Parquet message files, or a pattern of
    folders and files; new files whose name matches ``names`` are picked up as
    they arrive.
    """
    if kafka:
        raw = (
            spark.readStream.format("kafka")
            .option("startingOffsets", "earliest")
            .options(**dict(kafka))
            .load()
        )
        return raw.select(
            F.col("partition").cast("int").alias("topic_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
            F.to_utc_timestamp(F.col("timestamp"), F.current_timezone())
            .cast("timestamp_ntz")
            .alias("msg_ts"),
        )
    reader = spark.readStream.schema(routing.TOPIC_SCHEMA).option("pathGlobFilter", names)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_stream(writer, drain: bool) -> StreamingQuery:
    """Start a query; with ``drain`` process what is available, then stop."""
    if drain:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=FLUSH_INTERVAL).start()


def land_messages(stream: DataFrame, target: str, checkpoint: str, drain: bool = True) -> StreamingQuery:
    """Land every message as Parquet partitioned by routing source."""
    writer = (
        routing.landed_rows(stream)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .partitionBy("source")
        .outputMode("append")
    )
    return run_stream(writer, drain)


def quarantine_messages(stream: DataFrame, target: str, checkpoint: str, drain: bool = True) -> StreamingQuery:
    """Keep aside invalid JSON and untagged messages in their own table."""
    writer = (
        routing.quarantined(stream)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return run_stream(writer, drain)


def count_messages(stream: DataFrame, target: str, checkpoint: str, drain: bool = True) -> StreamingQuery:
    """Running message counts per source plus a '*' total, kept in the checkpoint.

    Each micro-batch rewrites the small result table with the complete counts.
    """
    counts = routing.decode(stream).groupBy("source").agg(F.count(F.lit(1)).alias("messages"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        total = batch.agg(F.sum("messages").alias("messages")).select(
            F.lit("*").alias("source"), F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages")
        )
        batch.select("source", F.col("messages").cast("bigint")).unionByName(total).write.mode(
            "overwrite"
        ).parquet(target)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return run_stream(writer, drain)


def typed_show_columns(decoded: DataFrame) -> DataFrame:
    """Show messages typed with the staging cell rules, plus a ``_reject`` struct."""
    typed, checks = [], []
    for c in fd.SHOWS.columns:
        raw = F.col("payload")[c.raw_header]
        value = parse_cell(c, raw)
        name = "event_ts" if c.name == "timestamp" else c.name
        typed.append(value.alias(name))
        reason = cells.verdict(raw, value, c.required, c.lenient)
        checks.append(
            F.when(
                reason.isNotNull(),
                F.struct(F.lit(c.name).alias("column_name"), reason.alias("reason"), raw.alias("raw_value")),
            )
        )
    return decoded.select(
        "topic_partition", "msg_offset", "msg_value", *typed, F.coalesce(*checks).alias("_reject")
    )


SHOW_COLUMNS = (
    "topic_partition", "msg_offset", "banner_id", "campaign_id", "user_id", "event_ts",
    "placement", "device_type", "os", "geo", "is_clicked",
)


def land_typed_shows(stream: DataFrame, target: str, checkpoint: str, drain: bool = True) -> StreamingQuery:
    """Land show messages typed like the staged show feed; rejects kept apart.

    Writes ``<target>/shows/batch=N`` and ``<target>/rejects/batch=N``.
    """
    decoded = routing.decode(stream).filter(F.col("source") == fd.SHOWS.stem)
    typed = typed_show_columns(decoded)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.filter(F.col("_reject").isNull()).select(*SHOW_COLUMNS).write.mode(
                "overwrite"
            ).parquet(f"{target}/shows/batch={batch_id}")
            batch.filter(F.col("_reject").isNotNull()).select(
                "topic_partition", "msg_offset", "_reject.*", "msg_value"
            ).write.mode("overwrite").parquet(f"{target}/rejects/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = typed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return run_stream(writer, drain)


# -- jobs over a topic table ------------------------------------------------


TOPIC_TABLE = "topic_messages.parquet"


def _topic_path(root: str) -> str:
    return f"{root.rstrip('/')}/{TOPIC_TABLE}"


def topic_table(spark: SparkSession, root: str) -> DataFrame:
    """The topic table of ``root`` read as a stream, be it one file or a folder of files.

    A stream takes a plain path for a folder, but a pattern may name either.
    Every file of the folder belongs to the table, as in a batch read.
    """
    return topic_stream(spark, f"{root.rstrip('/')}/{{{TOPIC_TABLE}}}", names="*")


def _read_landed(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def land_topic_messages(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic into Parquet partitioned by source and read it back."""
    configure(spark)
    out = run_dir(spark, "landing")
    land_messages(topic_table(spark, root), f"{out}/landed", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/landed").select(
        "topic_partition", "msg_offset", "source", "payload", "raw_value"
    )


def stream_ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages taken per source and in total ('*') by the landing stream."""
    configure(spark)
    out = run_dir(spark, "ingest-counts")
    count_messages(topic_table(spark, root), f"{out}/counts", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/counts")


def stream_quarantine_corrupt(spark: SparkSession, root: str) -> DataFrame:
    """Messages kept aside by the stream: invalid JSON or no routing tag."""
    configure(spark)
    out = run_dir(spark, "quarantine")
    quarantine_messages(topic_table(spark, root), f"{out}/quarantine", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/quarantine").select(
        "topic_partition", "msg_offset", "msg_key", "msg_value", "msg_ts", "reason"
    )


def stream_land_typed_shows(spark: SparkSession, root: str) -> DataFrame:
    """Show messages landed by the stream, typed like staged shows."""
    configure(spark)
    out = run_dir(spark, "typed-shows")
    land_typed_shows(topic_table(spark, root), out, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/shows").select(*SHOW_COLUMNS)


def route_topic_messages(spark: SparkSession, root: str) -> DataFrame:
    """Routing of every message, as the landing job does it, in one batch read."""
    configure(spark)
    return routing.routed(spark.read.parquet(_topic_path(root)))


def landed_source_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per landed source, the union of field names its messages carried."""
    configure(spark)
    return routing.field_names(spark.read.parquet(_topic_path(root)))
