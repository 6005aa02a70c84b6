"""Reports and audits of a stored vault: equal to bulk builds, and faults made up for the tests are found."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaultline.operators import business
from vaultline.plans import load_report, model, pipeline, quality_jobs
from vaultline.plans.warehouse import Deliveries, Warehouse


@pytest.fixture(scope="module")
def vault(spark, data_dir):
    return pipeline.stored_vault(spark, f"{data_dir}/sf0.001")[0]


def test_report_tells_how_the_vault_stood_after_each_load(spark, small, vault):
    report = {}
    for r in load_report.load_report(vault.table, dt.date(2024, 3, 1), dt.date(2024, 3, 31)).collect():
        report.setdefault(r["load_date"], {})[r["check_name"]] = (r["value"], r["added"], r["is_issue"])
    assert len(report) == 31 and {len(checks) for checks in report.values()} == {25}
    for day in (dt.date(2024, 3, 8),):
        w = Warehouse(Deliveries(spark, small, through=day.isoformat(), reuse=True), business.LoadCalendar(dt.date(2024, 3, 1), day))
        issues = 0
        for name in model.VAULT_TABLES:
            rows = w.table(name)
            total, new = rows.agg(F.count("*"), F.count_if(F.to_date("load_dts") == F.lit(day))).first()
            assert report[day][name] == (total, new, total == 0), (day, name)
            issues += total == 0
        for r in quality_jobs.orphans(w.table).collect():
            assert report[day][r["check_name"]] == (r["orphans"], None, r["orphans"] > 0)
            issues += r["orphans"] > 0
        for name in load_report.OPEN_VERSIONS:
            assert report[day][f"open_{name}"] == (w.table(name).filter("load_end_dts > '9999-01-01'").count(), None, False)
        assert report[day]["verdict"] == (issues, None, issues > 0)


def test_loads_in_order_report_like_the_stored_history(spark, small, vault):
    """The last day loaded on its own, twice; older days are refused."""
    days = [dt.date(2024, 3, d) for d in (14, 15)]
    store = pipeline.VaultStore(spark, pipeline.run_dir(spark, "test-vault"), vault.shapes)
    pipeline.backfill(store, small, days[0])
    report = lambda rows: sorted((r["check_name"], r["value"], r["added"], r["is_issue"]) for r in rows.collect())
    expected = report(load_report.load_report(vault.table, days[1], days[1]))
    assert report(pipeline.load_increment(store, small, days[1])) == expected
    assert report(pipeline.load_increment(store, small, days[1])) == expected
    with pytest.raises(ValueError):
        pipeline.load_increment(store, small, days[0])
    assert report(load_report.load_report(store.table, days[1], days[1])) == expected


def test_orphans_end_when_their_parent_comes(spark):
    """A show before its user, and one whose banner never comes."""
    at = lambda day: dt.datetime(2024, 3, day, 3)
    made = {
        "lnk_show": spark.createDataFrame([("s1", "u1", "b1", at(1)), ("s2", "u1", "b9", at(2))], "lnk_show_hk string, hub_user_hk string, hub_banner_hk string, load_dts timestamp_ntz"),
        "hub_user": spark.createDataFrame([("u1", at(3))], "hub_user_hk string, load_dts timestamp_ntz"),
        "hub_banner": spark.createDataFrame([("b1", at(1))], "hub_banner_hk string, load_dts timestamp_ntz"),
    }
    nothing = spark.createDataFrame([], "lnk_show_hk string, hub_user_hk string, load_dts timestamp_ntz, load_end_dts timestamp_ntz")
    rows = load_report.load_report(lambda name: made.get(name, nothing), dt.date(2024, 3, 1), dt.date(2024, 3, 4)).collect()
    values = lambda check: [r["value"] for r in sorted(rows, key=lambda r: r["load_date"]) if r["check_name"] == check]
    assert values("show_user") == [1, 2, 0, 0] and values("show_banner") == [0, 1, 1, 1]
    assert values("lnk_show") == [1, 2, 2, 2] and values("hub_user") == [0, 0, 1, 1]
    assert values("verdict") == [16, 17, 15, 15]


def test_audits_find_planted_faults(spark, vault):
    def spoiled(name):
        rows = vault.table(name)
        if name == "hub_user":
            first = rows.orderBy("user_id").limit(1)
            return rows.unionByName(first).unionByName(first.withColumn("hub_user_hk", F.lit(None).cast("string")).withColumn("user_id", F.lit(-1).cast("bigint")))
        if name == "sat_user":
            return rows.withColumn("hub_user_hk", F.when(F.col("user_id") == rows.agg(F.min("user_id")).first()[0], F.lit("0" * 31)).otherwise(F.col("hub_user_hk")))
        return rows

    duplicates = {(r["table_name"], r["key_columns"]): r["duplicate_keys"] for r in quality_jobs.unique_keys(spoiled).collect()}
    assert {k for k, n in duplicates.items() if n} == {("hub_user", "hub_user_hk"), ("hub_user", "user_id")}
    versions = spoiled("sat_user").filter(F.length("hub_user_hk") == 31).count()
    missing = {(r["child_table"], r["child_column"]): r["orphans"] for r in quality_jobs.foreign_keys(spoiled).collect()}
    assert {k: n for k, n in missing.items() if n} == {("sat_user", "hub_user_hk"): versions}
    rules = lambda table: {(r["layer"], r["table_name"], r["column_name"], r["rule"]): r["violations"] for r in quality_jobs.column_rules(table).collect()}
    clean, found = rules(vault.table), rules(spoiled)
    assert {k[1:]: n - clean[k] for k, n in found.items() if n != clean[k]} == {
        ("hub_user", "hub_user_hk", "not_null"): 1, ("sat_user", "hub_user_hk", "length(32)"): versions,
    }
    assert not any(n for k, n in clean.items() if k[3] == "not_null")
