"""Hash recipes, SCD2 outcomes, business metrics and bulk/incremental agreement."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from vaultline.functions import hashing
from vaultline.functions.hashing import hash_diff, hash_key, ts_text
from vaultline.operators import business, quality, vault
from vaultline.plans import model
from vaultline.plans.pipeline import VaultStore, backfill, load_increment
from vaultline.plans.warehouse import Deliveries, Warehouse


def test_golden_hashes(spark):
    df = spark.createDataFrame(
        [(1, "Москва", dt.datetime(2025, 2, 1, 10, 0, 0), "premium", dt.date(2025, 1, 18))],
        "id long, geo string, ts timestamp_ntz, tariff string, created date",
    )
    row = df.select(
        hash_key(F.col("id").cast("string")).alias("h1"),
        hash_key(F.lit("Россия"), F.col("geo"), F.col("geo")).alias("geo"),
        hash_key(F.col("id").cast("string"), ts_text(F.col("ts"))).alias("session"),
        hash_key(F.lit("10"), F.lit("1"), F.lit("1"), F.col("geo"), ts_text(F.col("ts"))).alias("show"),
        hash_diff(F.col("tariff"), F.lit(None).cast("string"), F.col("created").cast("string"),
                  F.lit(None).cast("string")).alias("diff"),
        hash_key(F.lit(None).cast("string"), F.lit("x")).alias("null_key"),
    ).first()
    assert row["h1"] == "c4ca4238a0b923820dcc509a6f75849b"
    assert row["geo"] == "74f679b0b8d09cbd08a7e6747098772c"
    assert row["session"] == "80bf1b1b11ee08f49dfb7d941fc7eb75"
    assert row["show"] == "22ced56bba127ab752d65619edf4859e"
    assert row["diff"] == "1b3786a8816884b09e9ccb61fe3d8a76"
    assert row["null_key"] is None


def test_timestamp_text_trims_fraction(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 2, 1, 10, 0, 0, 120000),), (dt.datetime(2025, 2, 1, 10, 0, 0),)], "ts timestamp_ntz"
    )
    assert [r[0] for r in df.select(ts_text(F.col("ts"))).collect()] == [
        "2025-02-01 10:00:00.12+00", "2025-02-01 10:00:00+00"
    ]


def _users(spark, rows):
    # Made-up cleansed user rows: (user_id, segment, tariff, load day).
    return spark.createDataFrame(
        [
            (u, s, t, dt.date(2024, 1, 1), None, dt.datetime.combine(d, dt.time(3)))
            for u, s, t, d in rows
        ],
        "user_id long, segment string, tariff string, date_create date, date_end date, load_ts timestamp_ntz",
    )


D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 8), dt.date(2024, 3, 15)


def test_scd2_outcomes(spark):
    rows = [
        (1, "mass", "A", D1), (1, "mass", "B", D2), (1, "mass", "A", D3),  # A, B, A: three versions
        (2, "vip", "basic", D1), (2, "vip", "basic", D2),                    # unchanged: one version
        (3, "sme", "basic", D1),                                             # absent later: stays open
        (4, "mass", None, D1), (4, "mass", "", D2),                          # NULL then '': same hash
        (5, "mass", "basic", D1), (5, "mass", "basic", D1),                 # exact repeat counts once
        (6, "mass", "basic", D1), (6, "mass", "promo", D2), (6, "mass", "family", D2),  # conflict: skipped
    ]
    hist = vault.scd2_history(model.SAT_USER, _users(spark, rows))
    got = {}
    for r in hist.collect():
        got.setdefault(r["user_id"], []).append((r["load_dts"].date(), r["load_end_dts"].date(), r["tariff"]))
    for k in got:
        got[k].sort()
    ghost = vault.GHOST.date()
    assert got[1] == [(D1, D2, "A"), (D2, D3, "B"), (D3, ghost, "A")]
    assert got[2] == [(D1, ghost, "basic")]
    assert got[3] == [(D1, ghost, "basic")]
    assert got[4] == [(D1, ghost, None)]
    assert got[5] == [(D1, ghost, "basic")]
    assert got[6] == [(D1, ghost, "basic")]
    skipped = vault.scd2_skipped(model.SAT_USER, _users(spark, rows)).collect()
    assert [(r["user_id"], r["load_ts"].date()) for r in skipped] == [(6, D2)]


def test_scd2_merge_matches_history(spark):
    rows = [(1, "mass", "A", D1), (1, "mass", "B", D2), (1, "mass", "A", D3), (2, "vip", "x", D2), (3, "s", "y", D1)]
    incoming = _users(spark, rows)
    open_rows = vault.scd2_history(model.SAT_USER, incoming.filter(F.to_date("load_ts") < D3))
    closed_before = open_rows.filter(F.col("load_end_dts") != vault.ghost())
    merge = vault.scd2_merge(
        model.SAT_USER, vault.current_rows(open_rows),
        incoming.filter(F.to_date("load_ts") == D3), dt.datetime.combine(D3, dt.time(3)),
    )
    kept = vault.current_rows(open_rows).join(merge.closed.select("user_id"), "user_id", "left_anti")
    after = closed_before.unionByName(merge.closed).unionByName(kept).unionByName(merge.inserted)
    want = vault.scd2_history(model.SAT_USER, incoming)
    cols = ["hub_user_hk", "load_dts", "load_end_dts", "tariff", "hash_diff"]
    assert sorted(after.select(cols).collect()) == sorted(want.select(cols).collect())


def test_metrics_worked_example(spark):
    # Made-up campaign day: budget 1000.00, three shows, one click.
    row = spark.createDataFrame([(decimal.Decimal("1000.00"), 3, 1)], "b decimal(12,2), n long, c long").select(
        *business.kpi_columns(F.col("b"), F.col("n"), F.col("c"))
    ).first()
    assert row["cpm"] == decimal.Decimal("333333.333333")
    assert row["cpc"] == decimal.Decimal("1000.000000")
    assert row["ctr"] == decimal.Decimal("0.333333")
    tie = spark.createDataFrame([(decimal.Decimal("1.00"), 128, 1), (decimal.Decimal("1.00"), 5, 0)],
                                "b decimal(12,2), n long, c long")
    rows = tie.select(*business.kpi_columns(F.col("b"), F.col("n"), F.col("c"))).collect()
    assert rows[0]["ctr"] == decimal.Decimal("0.007813")
    assert rows[1]["cpc"] == 0 and rows[1]["ctr"] == 0


def _cols(df, name):
    spec = {s.name: s for s in model.HUBS + model.LINKS + model.HISTORY_SATELLITES + model.DETAIL_SATELLITES}
    if name in spec:
        return [c for c in spec[name].output if c not in ("user_id", "banner_id", "campaign_id")]
    return df.columns


@pytest.mark.parametrize("through,day", [("2024-03-08", "2024-03-09"), ("2024-03-15", "2024-03-16")])
def test_backfill_plus_increment_equals_bulk(spark, small, through, day):
    """A stored vault loaded incrementally equals the bulk replay through the same day."""
    from vaultline.session import run_dir

    d_day = dt.date.fromisoformat(day)
    first = Deliveries(spark, small).calendar().first
    bulk = Warehouse(Deliveries(spark, small, through=day), business.LoadCalendar(first, d_day))
    store = VaultStore(spark, run_dir(spark, "test-vault"), bulk)
    backfill(store, small, dt.date.fromisoformat(through))
    load_increment(store, small, d_day)
    for name in model.VAULT_TABLES:
        want = bulk.table(name)
        cols = _cols(want, name)
        got_rows = sorted(store.table(name).select(cols).collect())
        want_rows = sorted(want.select(cols).collect())
        assert got_rows == want_rows, name


def test_a_repeated_or_failed_load_changes_nothing(spark, small, monkeypatch):
    """Loading a date again, also after an attempt that broke off, leaves the tables of one clean load."""
    from vaultline.session import run_dir

    day = dt.date(2024, 3, 2)
    store = VaultStore(spark, run_dir(spark, "test-vault"), Warehouse(Deliveries(spark, small, through="2024-03-02")))
    backfill(store, small, dt.date(2024, 3, 1))
    with monkeypatch.context() as broken:
        broken.setattr(VaultStore, "write_open", lambda *_: 1 / 0)  # after the closed versions are written
        with pytest.raises(ZeroDivisionError):
            load_increment(store, small, day)
    load_increment(store, small, day)
    sizes = {name: store.table(name).count() for name in ("hub_user", "sat_user", "sat_campaign", "lnk_show")}
    load_increment(store, small, day)
    assert {name: store.table(name).count() for name in sizes} == sizes
    assert store.table("sat_user").groupBy("user_id", "load_dts").count().where("count > 1").isEmpty()


def test_metrics_over_two_loads(spark):
    """Three shows with one click, then the same three again plus one unclicked show."""
    l1, l2 = dt.datetime(2024, 3, 1, 3), dt.datetime(2024, 3, 2, 3)
    event = dt.datetime(2024, 2, 29, 12)
    # Made-up link rows: four shows of campaign 1 on one day.
    lnk = spark.createDataFrame(
        [(f"s{i}", "c", 1, event, l1 if i < 4 else l2) for i in range(1, 5)],
        "lnk_show_hk string, hub_campaign_hk string, campaign_id int, event_timestamp timestamp_ntz, load_dts timestamp_ntz",
    )
    details = spark.createDataFrame(
        [(f"s{i}", 1, event, load, i == 1) for load in (l1, l2) for i in range(1, 4)] + [("s4", 1, event, l2, False)],
        "lnk_show_hk string, campaign_id int, timestamp timestamp_ntz, load_dts timestamp_ntz, is_clicked boolean",
    )
    sat = spark.createDataFrame(
        [("c", decimal.Decimal("1000.00"), dt.date(2024, 2, 1), dt.date(2024, 3, 31), "active", l1, vault.GHOST)],
        "hub_campaign_hk string, daily_budget decimal(15,2), start_date date, end_date date, status string, "
        "load_dts timestamp_ntz, load_end_dts timestamp_ntz",
    )
    cal = business.LoadCalendar(dt.date(2024, 3, 1), dt.date(2024, 3, 2))
    default = {r["lnk_show_hk"]: r for r in business.show_metrics_history(lnk, details, sat, cal).collect()}
    assert default["s1"]["cpm_calculated"] == decimal.Decimal("333333.333333")
    assert default["s1"]["load_dts"] == l1
    assert default["s4"]["load_dts"] == l2
    assert (default["s4"]["cpm_calculated"], default["s4"]["cpc_calculated"], default["s4"]["ctr"]) == (
        decimal.Decimal("142857.142857"), decimal.Decimal("500.000000"), decimal.Decimal("0.285714"))
    once = {r["lnk_show_hk"]: r for r in business.show_metrics_history(lnk, details, sat, cal, latest_detail=True).collect()}
    assert (once["s4"]["cpm_calculated"], once["s4"]["cpc_calculated"], once["s4"]["ctr"]) == (
        decimal.Decimal("250000.000000"), decimal.Decimal("1000.000000"), decimal.Decimal("0.250000"))


def test_effectivity_dates_only(spark):
    """A campaign stored as draft never becomes effective unless dates alone decide."""
    l1 = dt.datetime(2024, 3, 1, 3)
    pairs = spark.createDataFrame([("p", "c", l1)], "lnk_banner_campaign_hk string, hub_campaign_hk string, load_dts timestamp_ntz")
    sat = spark.createDataFrame(
        [("c", decimal.Decimal("1.00"), dt.date(2024, 3, 2), dt.date(2024, 3, 5), "draft", l1, vault.GHOST)],
        "hub_campaign_hk string, daily_budget decimal(15,2), start_date date, end_date date, status string, "
        "load_dts timestamp_ntz, load_end_dts timestamp_ntz",
    )
    cal = business.LoadCalendar(dt.date(2024, 3, 1), dt.date(2024, 3, 3))
    stored = business.effectivity_history(pairs, sat, cal).orderBy("load_dts").collect()
    assert [r["is_effective"] for r in stored] == [False, False, False]
    assert [r["load_end_dts"] for r in stored][-1] == vault.GHOST
    fresh = business.effectivity_history(pairs, sat, cal, dates_only=True).orderBy("load_dts").collect()
    assert [r["is_effective"] for r in fresh] == [False, True, True]


def test_detail_rows_changed_only(spark):
    # Made-up cleansed installs: one install delivered on three days, its source changing once.
    day = [dt.datetime(2024, 3, d, 3) for d in (2, 3, 4)]
    ts = dt.datetime(2024, 3, 1, 10)
    rows = spark.createDataFrame(
        [(7, ts, "баннер", day[0]), (7, ts, "баннер", day[1]), (7, ts, "органика", day[2])],
        "user_id long, install_timestamp timestamp_ntz, source string, load_ts timestamp_ntz",
    )
    every = vault.detail_rows(model.SAT_INSTALL_DETAIL, rows).collect()
    assert sorted(r["load_dts"] for r in every) == day
    changed = vault.detail_rows(model.SAT_INSTALL_DETAIL, rows, changed_only=True).collect()
    assert sorted((r["load_dts"], r["source"]) for r in changed) == [(day[0], "баннер"), (day[2], "органика")]


def test_campaign_budget_type(spark, small):
    from vaultline.plans.warehouse import Deliveries, Warehouse

    sat = Warehouse(Deliveries(spark, small)).table("sat_campaign")
    assert dict(sat.dtypes)["daily_budget"] == "decimal(15,2)"


def test_packed_keys_stay_distinct(spark):
    """Hash keys take half their bytes; texts made up to resemble them stay apart."""
    key = "0123456789abcdef" * 2
    texts = [key, key.upper(), key[:-1], key + "\n", "", "\x01#Eg", None]
    packed = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "k string").select(hashing.packed_key(F.col("k"))).collect()]
    assert bytes(packed[0]) == bytes.fromhex(key) and packed[-1] is None
    assert len({bytes(p) for p in packed[:-1]}) == len(texts) - 1


def test_orphans_count_every_row_of_a_key(spark):
    """Made-up keys: two rows without a parent share one key, and one row has none."""
    child = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    count = lambda **how: quality.orphan_count("c", child, "k", parent, "k", **how).first()["orphans"]
    assert (count(), count(null_is_orphan=False)) == (3, 2)
