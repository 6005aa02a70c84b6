"""What users do after they see a campaign, and which users campaigns share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.text import clean_label
from vaultline.operators import shows as sh
from vaultline.operators.asof import nearest
from vaultline.plans.report_jobs import unique_installs
from vaultline.plans.warehouse import Deliveries
from vaultline.session import run_dir
from vaultline.sources import feeds as fd

# Values of the feeds, as normalised by ``clean_label``.
FROM_BANNER, SIGN_UP, FIRST_ORDER = "баннер", "регистрация", "первый заказ"


def install_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each install with the banner and campaign its user last clicked, if a banner brought it.

    The click may lie any time before the install. Of clicks at the same time
    the smallest banner, then the smallest campaign, gets the credit.
    """
    deliveries = Deliveries(spark, root)
    installs = unique_installs(deliveries.cleansed(fd.INSTALLS)).select("user_id", "install_timestamp", "source")
    installs = installs.withColumn("_from_banner", F.coalesce(clean_label(F.col("source")) == FROM_BANNER, F.lit(False)))
    clicks = sh.unique_shows(deliveries.cleansed(fd.SHOWS)).filter(sh.clicked())
    click = F.struct("timestamp", (-F.col("banner_id")).alias("banner"), (-F.col("campaign_id")).alias("campaign"))
    credited = nearest(installs.filter("_from_banner"), clicks, "user_id", "install_timestamp", click)
    others = installs.filter("not _from_banner")
    return credited.unionByName(others, allowMissingColumns=True).select(
        "user_id", "install_timestamp", "source",
        (-F.col("match.banner")).alias("banner_id"), (-F.col("match.campaign")).alias("campaign_id"), F.col("match.timestamp").alias("click_ts"),
    )


def campaign_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, how many users saw it, clicked, then installed, signed up and ordered, in this order."""
    deliveries = Deliveries(spark, root)
    shows = sh.unique_shows(deliveries.cleansed(fd.SHOWS))
    users = shows.groupBy("campaign_id", "user_id").agg(F.min(F.when(sh.clicked(), F.col("timestamp"))).alias("clicked"))
    installs = deliveries.cleansed(fd.INSTALLS).select("user_id", "install_timestamp")
    actions = deliveries.cleansed(fd.ACTIONS).select("user_id", "session_start", clean_label(F.col("actions")).alias("action"))
    steps = (
        ("installed", "clicked", installs, "install_timestamp"),
        ("signed_up", "installed", actions.filter(F.col("action") == SIGN_UP), "session_start"),
        ("ordered", "signed_up", actions.filter(F.col("action") == FIRST_ORDER), "session_start"),
    )
    reached = users.filter("clicked is not null")
    for step, after, events, at in steps:
        reached = nearest(reached, events, "user_id", after, F.struct(F.col(at).alias("at")), before=False)
        reached = reached.withColumn(step, F.col("match.at")).drop("match")
    seen = users.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("shown"))
    later = reached.groupBy("campaign_id").agg(*[F.count(step).alias(step) for step in ("clicked", "installed", "signed_up", "ordered")])
    return seen.join(later, "campaign_id", "left").na.fill(0)


def campaign_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Users shared by each pair of campaigns, for pairs that share any.

    Users are numbered, those with the most campaigns first, and a campaign's
    audience becomes a bitmap in words of 64 users. Campaigns are compared by
    word, of which a campaign has one at most, instead of by user.
    """
    shows = Deliveries(spark, root).cleansed(fd.SHOWS)
    audience = shows.groupBy("campaign_id", "user_id").agg(F.lit(1).alias("_n")).drop("_n")
    folder = run_dir(spark, "audience")
    audience.write.parquet(f"{folder}/audience")
    audience = spark.read.parquet(f"{folder}/audience")
    users = audience.groupBy("user_id").agg(F.count(F.lit(1)).alias("campaigns")).sortWithinPartitions(F.desc("campaigns"))
    # Stored, so that a user keeps the number whichever task asks for it.
    users.select("user_id", F.monotonically_increasing_id().alias("n")).write.parquet(f"{folder}/users")
    numbered = audience.join(spark.read.parquet(f"{folder}/users"), "user_id")
    bit = F.expr("shiftleft(1L, cast(n & 63 as int))")
    words = numbered.groupBy("campaign_id", F.shiftright("n", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    a, b = (words.select("word", F.col("campaign_id").alias(f"campaign_{x}"), F.col("bits").alias(f"bits_{x}")) for x in "ab")
    both = F.bit_count(F.col("bits_a").bitwiseAND(F.col("bits_b"))).cast("bigint")
    shared = a.join(b, "word").filter("campaign_a < campaign_b").groupBy("campaign_a", "campaign_b").agg(F.sum(both).alias("shared_users")).filter("shared_users > 0")
    sizes = audience.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("users"))
    for x in "ab":
        shared = shared.join(sizes.select(F.col("campaign_id").alias(f"campaign_{x}"), F.col("users").alias(f"users_{x}")), f"campaign_{x}")
    union = F.col("users_a") + F.col("users_b") - F.col("shared_users")
    return shared.select("campaign_a", "campaign_b", "shared_users", "users_a", "users_b", (F.col("shared_users") / union).alias("overlap"))


def install_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the users who first installed on a day, how many had a session each day since."""
    deliveries = Deliveries(spark, root)
    cohorts = deliveries.cleansed(fd.INSTALLS).groupBy("user_id").agg(F.min("install_timestamp").alias("installed"))
    cohorts = cohorts.withColumn("cohort_date", F.to_date("installed"))
    # The last session of a day tells whether the user was active after the install.
    days = deliveries.cleansed(fd.ACTIONS).groupBy("user_id", F.to_date("session_start").alias("day")).agg(F.max("session_start").alias("last"))
    active = cohorts.join(days, "user_id").filter("last >= installed")
    active = active.groupBy("cohort_date", F.datediff("day", "cohort_date").alias("day_number")).agg(F.count(F.lit(1)).alias("active_users"))
    sizes = cohorts.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_users"))
    return active.join(sizes, "cohort_date").select(
        "cohort_date", "day_number", "active_users", "cohort_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )


def ctr_by_exposure(spark: SparkSession, root: str) -> DataFrame:
    """CTR of a campaign's first, second, third ... show to the same user.

    Shows are numbered within each hour and then shifted by what the earlier
    hours hold, so that a user with very many shows is not one task.
    """
    person = ("campaign_id", "user_id")
    hour = F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("timestamp"))
    shows = sh.unique_shows(Deliveries(spark, root).cleansed(fd.SHOWS)).withColumn("hour", hour)
    within = Window.partitionBy(*person, "hour").orderBy("timestamp", "banner_id", "geo")
    earlier = Window.partitionBy(*person).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = shows.groupBy(*person, "hour").agg(F.count(F.lit(1)).alias("n")).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = shows.withColumn("nth", F.row_number().over(within)).join(hours, [*person, "hour"])
    counts = numbered.groupBy("campaign_id", (F.col("nth") + F.col("before")).alias("exposure")).agg(*sh.click_counts())
    return sh.with_ctr(counts)
