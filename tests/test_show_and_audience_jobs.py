"""Jobs over shows and users, on small deliveries made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vaultline.operators.asof import nearest
from vaultline.plans import models, show_jobs, vault_jobs
from vaultline.plans.warehouse import Deliveries, Warehouse
from vaultline.sources import feeds as fd
from vaultline.streaming import campaign_hours, landing, publish, routing


def deliver(spark, root, rows):
    """Feed tables from ``{feed: [(delivery date, values...)]}``."""
    for feed in fd.FEEDS:
        schema = ", ".join(f"{c} string" for c in feed.names) + ", src_file string, src_line bigint"
        made = [(*values, f"{day}/000/{feed.stem}.csv", n) for n, (day, *values) in enumerate(rows.get(feed, []), 2)]
        spark.createDataFrame(made, schema).write.parquet(f"{root}/{feed.table}.parquet")


def show(day, banner, user, at, device="phone", clicked="0", campaign="1"):
    return (day, banner, campaign, user, at, "сайт", device, "iOS", "Орёл", clicked)


@pytest.fixture()
def feeds(spark, scratch):
    """A show that comes twice, one that comes late, and one of a campaign that no file lists."""
    deliver(spark, scratch, {
        fd.SHOWS: [
            show("2024-03-02", "5", "7", "2024-03-01 10:00:00"),
            show("2024-03-03", "5", "7", "2024-03-01 10:00:00", device=""),
            show("2024-03-03", "6", "8", "2024-03-01 11:00:00", clicked="1"),
            show("2024-03-03", "5", "9", "2024-03-02 11:00:00", campaign="2"),
        ],
        fd.USERS: [("2024-03-01", "7", "vip", "", "2024-01-01", None), ("2024-03-01", "8", "sme", "basic", "2024-01-01", None), ("2024-03-02", "7", "vip", "promo", "2024-01-01", None), ("2024-03-03", "07", "vip", "promo", "bad date", None)],
        fd.BANNERS: [("2024-03-01", "5", "видео", "text", "300x250", None)],
        fd.CAMPAIGNS: [("2024-03-01", "1", "10.00", "1.3.2024", "9.3.2024")],
    })
    return scratch


def test_show_mart(spark, feeds):
    rows = {r["user_id"]: r.asDict() for r in show_jobs.show_mart(spark, feeds).collect()}
    assert len(rows) == 3
    first, late, unlisted = rows[7], rows[8], rows[9]
    assert (first["device_type"], first["creative_type"], first["tariff"], first["segment"]) == (None, "видео", "promo", "vip")
    # Scored at the load of 2 March, when the show was the only one of its day.
    assert (first["cpm"], first["cpc"], first["ctr"]) == (Decimal("10000.000000"), 0, 0)
    assert (late["cpm"], late["cpc"], late["ctr"]) == (Decimal("3333.333333"), 10, Decimal("0.333333"))
    assert late["creative_type"] is None and late["tariff"] == "basic" and late["is_clicked"] is True
    assert unlisted["daily_budget"] is unlisted["cpm"] is unlisted["segment"] is None and unlisted["geo"] == "Орёл"


def test_late_rows_change_only_earlier_scores(spark, feeds):
    (row,) = show_jobs.late_show_metrics_drift(spark, feeds).collect()
    assert (row["load_dts"], row["campaign_id"], row["event_date"], row["later_rows"]) == (dt.datetime(2024, 3, 2, 3), 1, dt.date(2024, 3, 1), 2)
    assert (row["stored_cpm"], row["final_cpm"]) == (Decimal("10000.000000"), Decimal("3333.333333"))
    assert (row["stored_cpc"], row["final_cpc"], row["stored_ctr"], row["final_ctr"]) == (0, 10, 0, Decimal("0.333333"))


def test_show_sized_joins_need_no_shuffle(spark, feeds):
    w = Warehouse(Deliveries(spark, feeds))
    tables = show_jobs.show_tables(w, f"{feeds}/show-tables")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flat = show_jobs.flat_shows(*tables)
        assert flat.count() == 3
        plan = flat._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_vanished_keys(spark, feeds):
    """User 8 is missing twice; user 7 is last listed by a row that staging rejects."""
    found = [tuple(r) for r in vault_jobs.vanished_dimension_keys(spark, feeds).collect()]
    assert found == [("sat_user", 8, dt.date(2024, 3, 1), 2)]


@pytest.mark.parametrize("before", [True, False])
def test_nearest_row_like_brute_force(spark, before):
    """Gaps of many hours, several events at one time, missing keys and times, and one busy key."""
    rng, start = random.Random(3), dt.datetime(1969, 12, 30)
    moment = lambda: start + dt.timedelta(minutes=30 * rng.randint(0, 300))
    left = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([moment(), moment(), None])) for i in range(300)]
    right = [(rng.choice([1, 1, 1, 2, None]), moment(), rng.randint(1, 4)) for _ in range(150)]
    events = spark.createDataFrame(right, "k int, happened timestamp_ntz, n int")
    found = nearest(spark.createDataFrame(left, "id int, k int, at timestamp_ntz"), events, "k", "at", F.struct("happened", "n"), before)
    pick, fits = (max, lambda x, at: x <= at) if before else (min, lambda x, at: x >= at)
    expected = {i: None if k is None or at is None else pick(((t, n) for key, t, n in right if key == k and fits(t, at)), default=None) for i, k, at in left}
    assert {r["id"]: r["match"] and tuple(r["match"]) for r in found.collect()} == expected


def test_campaign_hours_follow_the_stream(spark, scratch):
    """Late and repeated messages count, and each batch writes the hours that it changed only."""
    inbox, target, checkpoint = f"{scratch}/inbox", f"{scratch}/hours", f"{scratch}/checkpoint"
    message = lambda campaign, at, clicked: json.dumps({"_source": "Fct_banners_show", "campaign_id": campaign, "timestamp": at, "is_clicked (0/1)": clicked})

    def send(name, values):
        rows = [(0, i, "k", v, None) for i, v in enumerate(values)]
        spark.createDataFrame(rows, routing.TOPIC_SCHEMA).coalesce(1).write.parquet(f"{inbox}/{name}")
        campaign_hours.count_hours(landing.topic_stream(spark, f"{inbox}/*"), target, checkpoint)
        return {(r["campaign_id"], r["hour_start"].hour): (r["impressions"], r["clicks"], r["ctr"]) for r in campaign_hours.current_hours(spark, target).collect()}

    first = send("a", [message("1", "2024-03-01 10:59:59", "1"), message("1", "2024-03-01T11:00:00Z", "0"), message("", "2024-03-01 11:00:00", "0"), "{"])
    assert first == {(1, 10): (1, 1, 1.0), (1, 11): (1, 0, 0.0)}
    again = message("1", "2024-03-01 13:10:00+03:00", "0")
    second = send("b", [again, again, message("2", "2024-01-01 00:30:00", "2"), message("1", "2024-03-01 12:00:00", None)])
    assert second == {(1, 10): (3, 1, 1 / 3), (1, 11): (1, 0, 0.0), (2, 0): (1, 0, 0.0)}
    changed = spark.read.parquet(target).groupBy("batch").count().collect()
    assert sorted(r["count"] for r in changed if r["count"]) == [2, 2]


def test_published_rows_are_in_the_topic(spark, feeds):
    rows = publish.publish_feed_messages(spark, feeds).collect()
    assert sorted((r["msg_key"], r["src_line"]) for r in rows) == sorted(
        (f.stem, n) for f, count in ((fd.SHOWS, 4), (fd.USERS, 4), (fd.BANNERS, 1), (fd.CAMPAIGNS, 1)) for n in range(2, count + 2)
    )
    campaign = next(json.loads(r["msg_value"]) for r in rows if r["msg_key"] == "CD_campaign")
    assert campaign == {"campaign_id": "1", "daily_budget": "10.00", "start_date": "1.3.2024", "end_date": "9.3.2024", "_source": "CD_campaign"}


def test_install_features_know_nothing_of_later_days(spark, scratch):
    user = lambda n, day="2024-03-01": (day, n, "vip", "", "2024-01-01", None)
    install = lambda n, at: ("2024-03-09", n, at, "баннер")
    deliver(spark, scratch, {
        fd.USERS: [user("1"), user("2"), user("3"), user("4", "2024-03-08")],
        fd.SHOWS: [show("2024-03-02", "5", "1", "2024-03-01 10:00:00", clicked="1"), show("2024-03-08", "5", "1", "2024-03-07 10:00:00", clicked="1")],
        fd.INSTALLS: [install("1", "2024-03-07 12:00:00"), install("2", "2024-03-02 12:00:00"), install("2", "2024-03-08 12:00:00")],
    })
    rows = {r["user_id"]: r for r in models.install_features(spark, scratch, dt.datetime(2024, 3, 5)).collect()}
    assert {k: (r["label"], round(2.718281828 ** r["log_clicks"]) - 1) for k, r in rows.items()} == {1: (1.0, 1), 3: (0.0, 0)}
