"""Reports without a reference statement: checked against brute force or held-out quality."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Observation, Window
from pyspark.sql import functions as F

from oracle import job
from vaultline.operators import shows as sh
from vaultline.plans.warehouse import Deliveries
from vaultline.sources import feeds as fd


def test_reach_estimate_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    est = job("campaign_reach_approx")(spark, root)
    exact = Deliveries(spark, root).cleansed(fd.SHOWS).groupBy("campaign_id").agg(
        F.count_distinct("user_id").alias("exact")
    )
    rows = est.join(exact, "campaign_id", "full").collect()
    assert all(r["reach_estimate"] is not None and r["exact"] is not None for r in rows)
    for r in rows:
        if r["exact"] <= 1000:
            assert r["reach_estimate"] == r["exact"]
        assert abs(r["reach_estimate"] - r["exact"]) <= 0.10 * r["exact"]


def test_frequency_distribution_sums_to_shows(spark, small):
    dist = job("frequency_distribution")(spark, small)
    per_campaign = dist.groupBy("campaign_id").agg(F.sum(F.col("users") * F.col("shows_per_user")).alias("s"))
    shows = sh.unique_shows(Deliveries(spark, small).cleansed(fd.SHOWS), keep_null_clicks=True)
    want = shows.groupBy("campaign_id").count()
    assert per_campaign.join(want, "campaign_id").filter(F.col("s") != F.col("count")).count() == 0
    assert per_campaign.count() == want.count()


def test_geo_variants_and_city_merge(spark, small):
    variants = job("geo_spelling_variants")(spark, small)
    by_city = job("ctr_by_city")(spark, small)
    cities = {r["city"] for r in by_city.collect()}
    assert cities == {r["city"] for r in variants.collect()}
    for city in cities:
        assert city == city.strip() and city == city.lower() and "ё" not in city
    w = Window.partitionBy("city")
    counted = variants.withColumn("n", F.count(F.lit(1)).over(w))
    assert counted.filter(F.col("variants") != F.col("n")).count() == 0


def _auc(scored, score_col, label_col="label"):
    """Area under the ROC curve by the rank-sum formula (ties get average rank)."""
    ranked = scored.select(score_col, label_col).withColumn(
        "r", F.avg(F.row_number().over(Window.orderBy(score_col)))
        .over(Window.partitionBy(score_col))
    )
    agg = ranked.agg(
        F.sum(F.when(F.col(label_col) == 1, F.col("r"))).alias("rs"),
        F.sum(F.col(label_col)).alias("p"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    p, n = agg["p"], agg["n"] - agg["p"]
    return (agg["rs"] - p * (p + 1) / 2) / (p * n)


def test_click_model_beats_group_baseline(spark, data_dir):
    from vaultline.plans.models import CLICK_SCORE_DAYS, CLICK_TRAIN_DAYS, click_features

    root = os.path.join(data_dir, "sf0.01")
    scored = job("click_model")(spark, root)
    rows = click_features(spark, root)
    held = rows.filter(F.col("event_date").between(*CLICK_SCORE_DAYS))
    train = rows.filter(F.col("event_date").between(*CLICK_TRAIN_DAYS))
    base = train.groupBy("placement", "device_type").agg(F.avg("label").alias("base"))
    joined = held.join(scored, "show_key").join(base, ["placement", "device_type"], "left").fillna({"base": 0.0})
    assert joined.count() == held.count() == scored.count()
    assert _auc(joined, "p_click") >= _auc(joined, "base") - 0.01
    stats = joined.agg(F.avg("p_click").alias("p"), F.avg("label").alias("y")).first()
    assert abs(stats["p"] - stats["y"]) <= 0.2 * stats["y"]
    assert joined.filter((F.col("p_click") < 0) | (F.col("p_click") > 1)).count() == 0


def test_quarantine_summary_adds_up(spark, small):
    summary = job("staging_quarantine_summary")(spark, small)
    rejects = job("staging_rejects")(spark, small)
    assert summary.agg(F.sum("rejected_rows")).first()[0] == rejects.count()
    per_feed = {r["feed"]: r["n"] for r in rejects.groupBy("feed").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["feed"]: r["n"] for r in summary.groupBy("feed").agg(F.sum("rejected_rows").alias("n")).collect()}
    assert got == per_feed


def test_effectivity_daily_counts_every_version(spark, small):
    daily = job("campaign_effectivity_daily")(spark, small)
    versions = job("sat_eff_banner_campaign")(spark, small)
    assert daily.agg(F.sum("linked_pairs")).first()[0] == versions.count()
    assert daily.agg(F.sum("effective_pairs")).first()[0] == versions.filter("is_effective").count()
    assert daily.filter(F.col("effective_pairs") > F.col("linked_pairs")).count() == 0


def test_models_score_after_observed_metrics(spark):
    """A session that has observed metrics can't be sent to executors, so no fitted model may hold it."""
    from vaultline.plans.models import fit_logistic, positive_probability

    rows = spark.range(40).select(F.col("id").cast("double").alias("x"), (F.col("id") >= 20).cast("double").alias("label"))
    seen = Observation()
    assert rows.observe(seen, F.count(F.lit(1)).alias("n")).count() == seen.get["n"]
    scored = fit_logistic(rows, (), ("x",), "label").transform(rows).select("label", positive_probability().alias("p")).collect()
    assert len(scored) == 40 and all((r["p"] >= 0.5) == (r["label"] == 1) for r in scored)


@pytest.mark.parametrize("model", ["click_model", "install_propensity_model"])
def test_scores_are_stored(spark, small, model):
    """The functions of a model are no part of the plans that use its scores."""
    scores = job(model)(spark, small)
    assert scores.count() > 0
    plan = scores._jdf.queryExecution().optimizedPlan().toString()
    assert "UDF" not in plan and "Join" not in plan
