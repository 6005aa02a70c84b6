"""Staging of CSV files and of the message topic, and replacement of delivery dates. File lines and messages here are made up for the tests, unless they come from the tables."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import json
import os

import pytest
from pyspark.sql import functions as F

from vaultline.plans import staging_jobs
from vaultline.sources import feeds as fd
from vaultline.sources.csv_files import feed_rows, read_feed_csv
from vaultline.streaming import landing, routing
from vaultline.streaming import staging as topic_staging

CAMPAIGN_LINES = {
    "2024-03-01/100/CD_campaign.csv": ["\ufeffcampaign_id;daily_budget;start_date;end_date", "1;100.50;1.3.2024;05.03.2024", "2;7,5;1.3.2024;5.3.2024", ";1.00;1.3.2024;5.3.2024"],
    "2024-03-02/100/CD_campaign.csv": ['"daily_budget";end_date;campaign_id;start_date', '"200.00";5.3.2024;"3";"2.3.2024"'],
    "2024-03-02/101/CD_banner.csv": ["\ufeffmessage (сообщение на баннере);banner_id", '"a ""b""; c";5', '"";6', 'plain "quote";7', '";";NA'],
    "2024-03-02/101/CD_user.csv": ["User_id;date_end", "9;junk"],
}


def _lines(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "src_file string, src_line bigint, line string")


@pytest.fixture()
def csv_root(spark, scratch):
    _lines(spark, CAMPAIGN_LINES).write.parquet(f"{scratch}/csv_lines.parquet")
    return scratch


def test_csv_values_follow_their_own_header(spark, csv_root):
    rows = {(r["src_file"], r["src_line"]): r for r in staging_jobs.stage_csv_feeds(spark, csv_root).collect()}
    first, other = rows["2024-03-01/100/CD_campaign.csv", 2], rows["2024-03-02/100/CD_campaign.csv", 2]
    assert (first["campaign_id"], first["daily_budget"], first["end_date"]) == (1, decimal.Decimal("100.50"), dt.date(2024, 3, 5))
    assert (other["campaign_id"], other["daily_budget"], other["start_date"]) == (3, decimal.Decimal("200.00"), dt.date(2024, 3, 2))
    assert other["load_ts"] == dt.datetime(2024, 3, 2, 3) and other["feed"] == "CD_campaign" and other["banner_id"] is None
    banners = sorted((r["src_line"], r["banner_id"], r["message"], r["size"]) for r in rows.values() if r["feed"] == "CD_banner")
    assert banners == [(2, 5, 'a "b"; c', None), (3, 6, None, None), (4, 7, 'plain "quote"', None), (5, None, ";", None)]
    assert [(r["user_id"], r["date_end"]) for r in rows.values() if r["feed"] == "CD_user"] == [(9, None)]
    assert len(rows) == 7  # a budget with a comma and a missing campaign id are rejected


def test_csv_columns_in_any_order_and_split_files(spark, scratch):
    """Files on disk whose headers differ; a block boundary may fall anywhere."""
    for day, order in (("2024-03-01", [0, 1, 2]), ("2024-03-02", [2, 0, 1])):
        os.makedirs(f"{scratch}/{day}/000")
        header = [fd.ACTIONS.columns[i].raw_header for i in order]
        lines = [[str(n), "2024-03-01 10:00:00", f"act {n}"] for n in range(300)]
        with open(f"{scratch}/{day}/000/Fct_actions.csv", "w", encoding="utf-8") as out:
            out.write("\n".join(";".join(line) for line in [header, *[[x[i] for i in order] for x in lines]]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        found = read_feed_csv(spark, scratch, fd.ACTIONS).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(found) == 600
    assert all(int(r["user_id"]) == r["src_line"] - 2 and r["actions"] == f"act {r['user_id']}" for r in found)


def test_csv_lines_split_like_a_csv_reader(spark, small):
    lines = fd.read_table(spark, small, "csv_lines")
    files = {}
    for r in sorted(lines.collect(), key=lambda r: (r["src_file"], r["src_line"])):
        files.setdefault(r["src_file"], []).append(r["line"])
    for feed in fd.FEEDS:
        expected = set()
        for name, text in files.items():
            if name.endswith(f"/{feed.stem}.csv"):
                header, *rows = csv.reader([text[0].lstrip("\ufeff"), *text[1:]], delimiter=";")
                places = {h.split(" (")[0].lower(): i for i, h in enumerate(header)}
                expected |= {(name, n, *(row[places[c]] if c in places else None for c in feed.names)) for n, row in enumerate(rows, 2)}
        assert {tuple(r) for r in feed_rows(lines, feed).select("src_file", "src_line", *feed.names).collect()} == expected


def _deliver(spark, root, rows):
    """Feed tables of which only the users have rows."""
    for feed in fd.FEEDS:
        schema = ", ".join(f"{c} string" for c in feed.names) + ", src_file string, src_line bigint"
        spark.createDataFrame(rows if feed is fd.USERS else [], schema).write.mode("overwrite").parquet(f"{root}/{feed.table}.parquet")


def test_a_date_loaded_again_keeps_no_old_rows(spark, scratch):
    user = lambda user_id, day, line: (user_id, "vip", None, "2024-01-01", None, f"{day}/000/CD_user.csv", line)
    _deliver(spark, scratch, [user("1", "2024-03-01", 2), user("2", "2024-03-02", 2), user("x", "2024-03-02", 3)])
    out = f"{scratch}/out"
    report = lambda job, *args: {(str(r["delivery_date"]), r["feed"]): tuple(r)[2:] for r in job(spark, scratch, out, *args).collect()}
    first = report(staging_jobs.cleanse_all)
    assert first["2024-03-01", "CD_user"] == first["2024-03-02", "CD_user"] == (1, 1, 0)
    # The second day comes again, now without any row that passes, then without any row.
    for rows, counts in (([user(None, "2024-03-02", 2)], (1, 0, 1)), ([], (0, 0, 0))):
        _deliver(spark, scratch, [user("1", "2024-03-01", 2), user("5", "2024-03-03", 2), *rows])
        again = report(staging_jobs.cleanse_all, "2024-03-02")
        assert again == {("2024-03-02", f.stem): counts if f is fd.USERS else (0, 0, 0) for f in fd.FEEDS}
        left = spark.read.parquet(f"{out}/cleansed/ad_users").collect()
        assert [r["user_id"] for r in left] == [1]
    assert report(staging_jobs.stage_all, "2024-03-03")["2024-03-03", "CD_user"] == (1, 1, 0)


def test_registered_staging_reports_add_up(spark, small):
    staged = {(r["delivery_date"], r["feed"]): r for r in staging_jobs.run_staging(spark, small).collect()}
    cleansed = {(r["delivery_date"], r["feed"]): r for r in staging_jobs.run_cleansing(spark, small).collect()}
    assert staged.keys() == cleansed.keys() and len(staged) == 31 * 6
    for feed in fd.FEEDS:
        own = [r for (_, stem), r in staged.items() if stem == feed.stem]
        assert sum(r["rows_read"] for r in own) == fd.read_feed(spark, small, feed).count()
    assert all(r["rows_staged"] == cleansed[k]["rows_staged"] == r["rows_read"] - r["rows_rejected"] for k, r in staged.items())
    assert sum(r["rows_dropped"] for r in cleansed.values()) > 0
    scanned = staging_jobs.scan_feed_files(spark, small).groupBy("delivery_date", "source").count().collect()
    assert {(r["delivery_date"], r["source"]): r["count"] for r in scanned} == {k: r["rows_read"] for k, r in staged.items() if r["rows_read"]}


MESSAGES = [
    {"_source": "CD_campaign", "\ufeffcampaign_id": "4", "daily_budget": "10.00", "start_date": "1.3.2024", "end_date": "2.3.2024"},
    {"_source": "CD_campaign", "\ufeffcampaign_id": "4", "daily_budget": "ten", "start_date": "1.3.2024", "end_date": "2.3.2024"},
    {"_source": "CD_user", "User_id": "8", "tariff": "NA", "segment": None, "date_create": ""},
    {"_source": "Fct_banners_show", "banner_id": "1", "is_clicked (0/1)": "1", "placement (сайт/приложение/соцсеть)": "сайт"},
    {"_source": "elsewhere", "banner_id": "1"},
    {"banner_id": "1"},
]


def _send(spark, inbox, name, first, messages):
    rows = [(0, first + i, "k", json.dumps(m, ensure_ascii=False), None) for i, m in enumerate(messages)]
    spark.createDataFrame(rows, routing.TOPIC_SCHEMA).coalesce(1).write.parquet(f"{inbox}/{name}")


def test_topic_staging_survives_a_failed_batch(spark, scratch, monkeypatch):
    inbox, target, checkpoint = f"{scratch}/inbox", f"{scratch}/staged", f"{scratch}/checkpoint"
    run = lambda: topic_staging.stage_topic(landing.topic_stream(spark, f"{inbox}/*"), target, checkpoint)
    ids = lambda feed: sorted(r["msg_offset"] for r in topic_staging.staged_feed(spark, target, feed).collect())
    _send(spark, inbox, "a", 0, MESSAGES)
    run()
    assert {f.stem: ids(f) for f in fd.FEEDS if ids(f)} == {"CD_campaign": [0], "CD_user": [2], "Fct_banners_show": [3]}
    rejected = topic_staging.rejected_messages(spark, target).collect()
    assert [(r["msg_offset"], r["feed"], r["column_name"], r["reason"], r["raw_value"]) for r in rejected] == [(1, "CD_campaign", "daily_budget", "unparseable", "ten")]

    _send(spark, inbox, "b", 10, MESSAGES)

    def fail(typed, feed):
        raise OSError("the disk is full")

    with monkeypatch.context() as m:
        m.setattr(topic_staging, "_rejected", fail)  # after the six tables have been written
        with pytest.raises(Exception):
            run()
    assert ids(fd.CAMPAIGNS) == [0] and ids(fd.SHOWS) == [3]
    run()
    run()
    assert ids(fd.CAMPAIGNS) == [0, 10] and ids(fd.SHOWS) == [3, 13] and ids(fd.USERS) == [2, 12]
    user = topic_staging.staged_feed(spark, target, fd.USERS).first()
    assert user["user_id"] == 8 and user["tariff"] is user["segment"] is user["date_create"] is None


def test_topic_feeds_have_the_types_of_files(spark, small):
    """Every message of a declared feed is accepted or rejected by the rules of its staging job."""
    topic = routing.decode(fd.read_table(spark, small, "topic_messages"))
    counts = {r["feed"]: r["count"] for r in topic_staging.stage_topic_feeds(spark, small).groupBy("feed").count().collect()}
    for feed in fd.FEEDS:
        own = topic.filter(F.col("source") == feed.stem)
        typed = topic_staging.typed_messages(topic, feed)
        assert typed.count() == own.count() and typed.filter("_reject is null").count() == counts.get(feed.stem, 0)
        assert routing.unknown_fields(topic, feed).count() == 0
    renamed = topic.withColumn("source", F.lit(fd.USERS.stem)).filter(F.col("msg_key") == fd.CAMPAIGNS.stem)
    assert {r["field"] for r in routing.unknown_fields(renamed, fd.USERS).collect()} == set(fd.CAMPAIGNS.names)
