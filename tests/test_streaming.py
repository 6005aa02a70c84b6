"""The landing stream: exactly-once output across a restart, equal to the batch routing."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from vaultline.streaming import campaign_hours, landing, routing


def _write_part(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_tmp_" + name))
    src = os.path.join(folder, "_tmp_" + name)
    part = next(f for f in os.listdir(src) if f.endswith(".parquet"))
    os.rename(os.path.join(src, part), os.path.join(folder, name + ".parquet"))


def test_landing_survives_restart(spark, small, scratch):
    topic = spark.read.parquet(os.path.join(small, "topic_messages.parquet"))
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    first = topic.filter(F.col("msg_offset") % 2 == 0)
    second = topic.filter(F.col("msg_offset") % 2 == 1)
    _write_part(first, inbox, "part-a")
    target, ckpt = os.path.join(scratch, "landed"), os.path.join(scratch, "ckpt")
    landing.land_messages(landing.topic_stream(spark, inbox), target, ckpt)
    # A new file arrives while the job is stopped; the restart takes only it.
    _write_part(second, inbox, "part-b")
    landing.land_messages(landing.topic_stream(spark, inbox), target, ckpt)
    landing.land_messages(landing.topic_stream(spark, inbox), target, ckpt)
    landed = spark.read.parquet(target)
    assert landed.count() == topic.count()
    assert landed.select("topic_partition", "msg_offset").distinct().count() == topic.count()
    want = routing.landed_rows(topic).select("topic_partition", "msg_offset", "source", "raw_value")
    got = landed.select("topic_partition", "msg_offset", "source", "raw_value")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_counts_equal_batch(spark, small):
    got = {r["source"]: r["messages"] for r in landing.stream_ingest_counts(spark, small).collect()}
    batch = routing.decode(spark.read.parquet(os.path.join(small, "topic_messages.parquet")))
    want = {r["source"]: r["count"] for r in batch.groupBy("source").count().collect()}
    want["*"] = sum(want.values())
    assert got == want


def test_quarantine_and_typed_shows(spark, small):
    quarantine = landing.stream_quarantine_corrupt(spark, small)
    reasons = {r["reason"] for r in quarantine.collect()}
    assert reasons <= {"invalid_json", "no_source"}
    routed = routing.routed(spark.read.parquet(os.path.join(small, "topic_messages.parquet")))
    assert quarantine.count() == routed.filter(F.col("source").isin("corrupt", "unknown")).count()
    shows = landing.stream_land_typed_shows(spark, small)
    assert shows.count() <= routed.filter(F.col("source") == "Fct_banners_show").count()
    decoded = routing.decode(spark.read.parquet(os.path.join(small, "topic_messages.parquet")))
    typed = landing.typed_show_columns(decoded.filter(F.col("source") == "Fct_banners_show"))
    assert shows.exceptAll(typed.filter("_reject is null").select(shows.columns)).count() == 0
    assert shows.count() == typed.filter("_reject is null").count()


def test_publish_round_trip(spark, small):
    """A published message decodes back to the row's texts, NULL as ''."""
    from vaultline.sources import feeds as fd
    from vaultline.streaming.publish import feed_messages

    raw = fd.read_feed(spark, small, fd.USERS)
    msgs = feed_messages(raw, fd.USERS)
    decoded = msgs.select(
        "src_file", "src_line", F.from_json("msg_value", "map<string,string>").alias("m"), "msg_key"
    ).select(
        "src_file", "src_line", "msg_key",
        *[F.col("m")[c].alias(c) for c in fd.USERS.names], F.col("m")["_source"].alias("_source"),
    )
    want = raw.select("src_file", "src_line", *[F.coalesce(c, F.lit("")).alias(c) for c in fd.USERS.names])
    got = decoded.drop("msg_key", "_source")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert decoded.filter(F.col("msg_key") != "CD_user").count() == 0


def test_only_whole_strict_objects_are_routed(spark):
    """Message values made up for the test."""
    values = {
        '{"_source": "CD_user", "a": "1"}': ("CD_user", None),
        ' {"a": "1"} ': ("unknown", "no_source"),
        '{"_source": "unknown"}': ("unknown", None),
        '{"_source": null}': ("unknown", None),
        "{'_source': 'CD_user'}": ("corrupt", "invalid_json"),
        '{"_source": "CD_user"} more': ("corrupt", "invalid_json"),
        '{"_source": "CD_user"}] junk': ("corrupt", "invalid_json"),
        '{"_source": "CD_user"}]': ("corrupt", "invalid_json"),
        '{"_source": "CD_user"}] {"a": "1"}': ("corrupt", "invalid_json"),
        '{"_source": "CD_user"}, "end": 1}]': ("corrupt", "invalid_json"),
        '{"_source": "CD_user", "a": "}]"}': ("CD_user", None),
        '{"a": "1"}, {"a": "2"}': ("corrupt", "invalid_json"),
        '{"_source": "CD_us': ("corrupt", "invalid_json"),
        "": ("corrupt", "invalid_json"),
        "null": ("corrupt", "invalid_json"),
    }
    rows = [(0, i, "CD_user", v, None) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, routing.TOPIC_SCHEMA)
    sources = {r["msg_offset"]: r["source"] for r in routing.decode(messages).collect()}
    reasons = {r["msg_offset"]: r["reason"] for r in routing.quarantined(messages).collect()}
    assert {v: (sources[i], reasons.get(i)) for i, v in enumerate(values)} == values


FOLDER_JOBS = (
    landing.land_topic_messages,
    campaign_hours.stream_campaign_hours,
    landing.stream_ingest_counts,
    landing.stream_land_typed_shows,
    landing.stream_quarantine_corrupt,
)


@pytest.mark.parametrize("job", FOLDER_JOBS, ids=lambda job: job.__name__)
def test_topic_table_may_be_a_folder_of_files(spark, small, scratch, job):
    """The same messages, dealt over several files, give the same results."""
    topic = spark.read.parquet(os.path.join(small, "topic_messages.parquet"))
    topic.repartition(3).write.parquet(os.path.join(scratch, "topic_messages.parquet"))
    whole, dealt = [job(spark, root).select(F.to_json(F.struct("*"))) for root in (small, scratch)]
    assert whole.count() > 0
    assert whole.exceptAll(dealt).count() == 0 and dealt.exceptAll(whole).count() == 0


@pytest.mark.parametrize("job", FOLDER_JOBS, ids=lambda job: job.__name__)
def test_files_of_a_topic_table_may_have_any_name(spark, small, scratch, job):
    """A table written by another tool, without the usual ending of its files."""
    source = os.path.join(small, "topic_messages.parquet")
    table = os.path.join(scratch, "topic_messages.parquet")
    os.makedirs(table)
    shutil.copyfile(source, os.path.join(table, "part-0"))
    whole, named = [job(spark, root).select(F.to_json(F.struct("*"))) for root in (small, scratch)]
    assert whole.count() > 0
    assert whole.exceptAll(named).count() == 0 and named.exceptAll(whole).count() == 0
