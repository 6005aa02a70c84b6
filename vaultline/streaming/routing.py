"""Decoding and routing of feed messages; the same expressions serve batch and stream.

A message value is one flat JSON object of strings tagged with ``_source``.
Routing source: the ``_source`` value; ``unknown`` for an object without it;
``corrupt`` when the value is not a valid JSON object. The payload is the
object without ``_source``, keys exactly as sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from vaultline.sources.feeds import Feed, header_name

SOURCE_KEY = "_source"
# What identifies a message.
MESSAGE_KEY = ("topic_partition", "msg_offset")
UNKNOWN = "unknown"
CORRUPT = "corrupt"

# Columns of a message as read from the topic.
TOPIC_SCHEMA = StructType(
    [
        StructField("topic_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("msg_key", StringType()),
        StructField("msg_value", StringType()),
        StructField("msg_ts", TimestampNTZType()),
    ]
)


def _decoded(value: Column) -> Column:
    """The object as a map; NULL unless the whole value is one object in strict JSON.

    Spark's parser ignores text after a complete value. Read as the only
    element of an array, an object can be followed by ``]`` alone. Where that
    occurs, it is also read inside an object, in which ``]`` can't follow it.
    """
    strict = {"allowSingleQuotes": "false"}
    one = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<map<string,string>>", strict)
    inside = F.from_json(F.concat(F.lit('{"value":'), value, F.lit(',"end":1}')), "end int", strict)
    whole = ~value.rlike(r"\}\s*\]") | inside["end"].isNotNull()
    return F.when((F.size(one) == 1) & whole, F.get(one, F.lit(0)))


def decode(messages: DataFrame) -> DataFrame:
    """Adds ``_obj`` (the decoded map or NULL), ``source`` and ``payload``."""
    obj = _decoded(F.col("msg_value"))
    out = messages.withColumn("_obj", obj)
    tagged = F.map_contains_key(F.col("_obj"), SOURCE_KEY)
    source = (
        F.when(F.col("_obj").isNull(), F.lit(CORRUPT))
        .when(tagged, F.coalesce(F.col("_obj")[SOURCE_KEY], F.lit(UNKNOWN)))
        .otherwise(F.lit(UNKNOWN))
    )
    payload = F.map_filter(F.col("_obj"), lambda k, v: k != F.lit(SOURCE_KEY))
    return out.withColumn("source", source).withColumn("payload", payload)


def routed(messages: DataFrame) -> DataFrame:
    """(topic_partition, msg_offset, source, field_count, key_matches)."""
    d = decode(messages)
    return d.select(
        "topic_partition",
        "msg_offset",
        "source",
        F.when(F.col("_obj").isNotNull(), F.size("payload")).cast("int").alias("field_count"),
        (
            F.col("_obj").isNotNull()
            & F.map_contains_key(F.col("_obj"), SOURCE_KEY)
            & F.coalesce(F.col("source") == F.col("msg_key"), F.lit(False))
        ).alias("key_matches"),
    )


def landed_rows(messages: DataFrame) -> DataFrame:
    """Rows as landed: one per message with its source, payload and raw value."""
    return decode(messages).select(
        "topic_partition",
        "msg_offset",
        "source",
        "payload",
        F.col("msg_value").alias("raw_value"),
    )


def quarantined(messages: DataFrame) -> DataFrame:
    """Messages that are not JSON objects or carry no routing tag, with the reason."""
    d = decode(messages)
    reason = F.when(F.col("_obj").isNull(), F.lit("invalid_json")).when(
        ~F.map_contains_key("_obj", SOURCE_KEY), F.lit("no_source")
    )
    return d.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "topic_partition", "msg_offset", "msg_key", "msg_value", "msg_ts", "reason"
    )


def field_names(messages: DataFrame) -> DataFrame:
    """Per (source, field): messages carrying it and messages of the source."""
    d = decode(messages).filter(F.col("_obj").isNotNull())
    per_source = d.groupBy("source").agg(F.count(F.lit(1)).alias("messages_in_source"))
    per_field = (
        d.select("source", F.explode(F.map_keys("payload")).alias("field"))
        .groupBy("source", "field")
        .agg(F.count(F.lit(1)).alias("messages_with_field"))
    )
    return per_field.join(per_source, "source").select(
        "source", "field", "messages_with_field", "messages_in_source"
    )


def feed_rows(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Raw rows of the messages of one feed, bound by header name, with the whole message in ``msg_value``.

    Keys are raw CSV headers: a byte-order mark and notes in parentheses are
    no part of a name. A field that is absent gives NULL.
    """
    fields = F.transform_keys("payload", lambda k, v: header_name(k))
    own = decoded.filter(F.col("source") == feed.stem).select(*MESSAGE_KEY, "msg_value", fields.alias("_fields"))
    return own.select(*MESSAGE_KEY, "msg_value", *[F.col("_fields")[name].alias(name) for name in feed.names])


def unknown_fields(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Per name that messages of a feed carry but the feed does not declare: how many do. Shows a changed export."""
    names = F.array_except(F.transform(F.map_keys("payload"), header_name), F.array(*map(F.lit, feed.names)))
    return decoded.filter(F.col("source") == feed.stem).select(F.explode(names).alias("field")).groupBy("field").agg(F.count(F.lit(1)).alias("messages"))
