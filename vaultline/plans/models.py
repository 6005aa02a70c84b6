"""Learned scores: click probability per show and install propensity per user.

Both are Spark ML pipelines (string indexing, one-hot encoding, logistic
regression). Training reads cached, feature-sized rows; scoring is a
narrow map over the rows to score.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.llm.store import stored
from vaultline.operators import shows as sh
from vaultline.operators.vault import moment
from vaultline.plans.report_jobs import show_key
from vaultline.plans.warehouse import Deliveries
from vaultline.session import run_dir
from vaultline.sources import feeds as fd

# Shows of these UTC days train the click model; the next days are scored.
CLICK_TRAIN_DAYS = (dt.date(2024, 3, 1), dt.date(2024, 3, 23))
CLICK_SCORE_DAYS = (dt.date(2024, 3, 24), dt.date(2024, 3, 30))
CLICK_FEATURES = ("placement", "device_type", "os", "city", "creative_type", "hour", "campaign", "slot")


def fit_logistic(
    train: DataFrame, categorical: tuple[str, ...], numeric: tuple[str, ...], label: str,
    reg: float = 0.001,
) -> PipelineModel:
    """Fit indexers, one-hot encoders and a logistic regression.

    Unseen or NULL categories at scoring time map to an extra "unknown" slot.
    The model is saved and loaded: a freshly fitted one holds a training
    summary with the session in it, which can't go to the executors once the
    session has observed metrics.
    """
    stages = []
    if categorical:
        stages += [
            StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical
        ]
        stages.append(
            OneHotEncoder(
                inputCols=[f"{c}_ix" for c in categorical],
                outputCols=[f"{c}_oh" for c in categorical],
                handleInvalid="keep",
            )
        )
    stages.append(
        VectorAssembler(inputCols=[f"{c}_oh" for c in categorical] + list(numeric), outputCol="features")
    )
    stages.append(LogisticRegression(featuresCol="features", labelCol=label, regParam=reg, maxIter=50))
    path = run_dir(train.sparkSession, "model")
    Pipeline(stages=stages).fit(train).save(path)
    return PipelineModel.load(path)


def positive_probability() -> Column:
    """The positive-class probability of a transformed row."""
    return vector_to_array(F.col("probability"))[1]


def _scored(model: PipelineModel, rows: DataFrame, purpose: str, *columns: str | Column) -> DataFrame:
    """Stored ``columns`` of the rows that ``model`` scored.

    The rows are stored before, so that the model's functions run in a plan of
    a single stage, and never in the plans of those who use the scores.
    """
    return stored(model.transform(stored(rows, f"{purpose}-input")).select(*columns), purpose)


def _text(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit("(none)"))


def click_features(spark: SparkSession, root: str) -> DataFrame:
    """Shows with their context features, label and show key."""
    d = Deliveries(spark, root)
    shows = sh.unique_shows(d.cleansed(fd.SHOWS))
    cities = sh.city_lookup(shows)
    kinds = sh.latest_by_provenance(d.cleansed(fd.BANNERS), "banner_id", "creative_type")
    rows = show_key(shows).join(cities, "geo", "left").join(kinds, "banner_id", "left")
    return rows.select(
        "show_key",
        F.to_date("timestamp").alias("event_date"),
        _text(F.col("placement")).alias("placement"),
        _text(F.col("device_type")).alias("device_type"),
        _text(F.col("os")).alias("os"),
        _text(F.col("city")).alias("city"),
        sh.label_or_unknown(F.col("creative_type")).alias("creative_type"),
        F.hour("timestamp").cast("string").alias("hour"),
        F.col("campaign_id").cast("string").alias("campaign"),
        F.concat_ws("|", _text(F.col("placement")), _text(F.col("device_type"))).alias("slot"),
        sh.clicked().cast("double").alias("label"),
    )


# Pseudo-count of the prior in the smoothed per-value click rates.
PRIOR_WEIGHT = 200.0


def _value_counts(train: DataFrame, columns: tuple[str, ...], label: str, fold: Column) -> DataFrame:
    """``column, value, fold, s, n``: labels and rows of each value of each column, in one pass over ``train``.

    The table is stored, so Spark knows its size and can join it without a shuffle of the rows.
    """
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    values = train.select(fold.alias("fold"), F.col(label).alias("label"), each.alias("_v")).groupBy("_v.column", "_v.value", "fold")
    return stored(values.agg(F.sum("label").alias("s"), F.count(F.lit(1)).alias("n")), "value-counts")


def _log_odds(labels: Column, rows: Column, prior: float) -> Column:
    rate = (labels + F.lit(PRIOR_WEIGHT * prior)) / (rows + F.lit(PRIOR_WEIGHT))
    return F.log(rate / (F.lit(1.0) - rate))


def target_encode(train: DataFrame, rows: DataFrame, columns: tuple[str, ...], label: str) -> DataFrame:
    """Replace each categorical column by the log-odds of its smoothed training rate.

    Rates shrink towards the overall rate with ``PRIOR_WEIGHT`` pseudo-rows, so
    rare values carry little weight.
    """
    prior = train.agg(F.avg(label).alias("p")).first()["p"] or 0.0
    counts, out = _value_counts(train, columns, label, F.lit(0)), rows
    for c in columns:
        table = counts.filter(F.col("column") == c).select(F.col("value").alias(c), _log_odds(F.col("s"), F.col("n"), prior).alias(f"{c}_te"))
        out = out.join(table, c, "left")
    default = math.log(prior / (1 - prior)) if 0.0 < prior < 1.0 else 0.0
    return out.fillna({f"{c}_te": default for c in columns})


# Training rows are encoded out of fold, so weights are fitted on rates that
# did not see the row's own label.
FOLDS = 5


def target_encode_out_of_fold(train: DataFrame, columns: tuple[str, ...], label: str, key: str) -> DataFrame:
    """Training rows with each column's smoothed rate computed from the other folds."""
    prior = train.agg(F.avg(label).alias("p")).first()["p"] or 0.0
    fold = F.abs(F.xxhash64(key)) % FOLDS
    counts, out = _value_counts(train, columns, label, fold), train.withColumn("_fold", fold)
    value = Window.partitionBy("column", "value")  # at most one row per fold
    rest = [F.sum(c).over(value) - F.col(c) for c in ("s", "n")]
    rates = stored(counts.select("column", "value", "fold", _log_odds(*rest, prior).alias("rate")), "value-rates")
    for c in columns:
        table = rates.filter(F.col("column") == c).select(F.col("value").alias(c), F.col("fold").alias("_fold"), F.col("rate").alias(f"{c}_te"))
        out = out.join(table, [c, "_fold"], "left")
    return out.drop("_fold")


def click_model(spark: SparkSession, root: str) -> DataFrame:
    """p_click for every show of the scoring days, learned from earlier days.

    Each context feature becomes its smoothed training click rate (as
    log-odds); a logistic regression weighs the features.
    """
    # Both periods come from one pass over the feeds.
    rows = stored(click_features(spark, root).filter(F.col("event_date").between(CLICK_TRAIN_DAYS[0], CLICK_SCORE_DAYS[1])), "click-features")
    train = rows.filter(F.col("event_date").between(*CLICK_TRAIN_DAYS))
    encoded_train = stored(target_encode_out_of_fold(train, CLICK_FEATURES, "label", "show_key"), "click-training")
    model = fit_logistic(encoded_train, (), tuple(f"{c}_te" for c in CLICK_FEATURES), "label")
    score = target_encode(train, rows.filter(F.col("event_date").between(*CLICK_SCORE_DAYS)), CLICK_FEATURES, "label")
    return _scored(model, score, "click-scores", "show_key", positive_probability().alias("p_click"))


# Exposure counts before this moment, installs from it on.
INSTALL_CUTOFF = dt.datetime(2024, 3, 16)


def install_features(spark: SparkSession, root: str, cutoff: dt.datetime = INSTALL_CUTOFF) -> DataFrame:
    """Per user without an install before ``cutoff``: profile and exposure up to it, and whether the user installed later.

    Nothing known only after the cut-off is a feature, so the model says what
    could have been said then.
    """
    d, at = Deliveries(spark, root), moment(cutoff)
    known = d.cleansed(fd.USERS).filter(F.col("load_ts") < at)
    users = sh.latest_by_provenance(known, "user_id", "segment", "tariff", "date_end")
    earlier = sh.unique_shows(d.cleansed(fd.SHOWS).filter(F.col("timestamp") < at), keep_null_clicks=True)
    exposure = earlier.groupBy("user_id").agg(F.count(F.lit(1)).alias("shows"), F.count_if(sh.clicked()).alias("clicks"))
    installs = d.cleansed(fd.INSTALLS).groupBy("user_id").agg(F.min("install_timestamp").alias("installed_at"))
    rows = users.join(exposure, "user_id", "left").join(installs, "user_id", "left")
    return rows.filter(F.col("installed_at").isNull() | (F.col("installed_at") >= at)).select(
        "user_id",
        sh.label_or_unknown(F.col("segment")).alias("segment"),
        sh.label_or_unknown(F.col("tariff")).alias("tariff"),
        F.col("date_end").isNull().cast("string").alias("active"),
        F.log1p(F.coalesce(F.col("shows"), F.lit(0))).alias("log_shows"),
        F.log1p(F.coalesce(F.col("clicks"), F.lit(0))).alias("log_clicks"),
        F.col("installed_at").isNotNull().cast("double").alias("label"),
        # A stable split: a fifth of the users is held out from training.
        (F.abs(F.xxhash64("user_id")) % 5 == 0).alias("held_out"),
    )


def install_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability of a later install for every user without one at the cut-off, trained on four fifths of them."""
    rows = stored(install_features(spark, root), "install-features")
    train = rows.filter(~F.col("held_out")).persist()
    model = fit_logistic(train, ("segment", "tariff", "active"), ("log_shows", "log_clicks"), "label")
    train.unpersist()
    installed = F.col("label").cast("boolean").alias("installed")
    return _scored(model, rows, "install-scores", "user_id", positive_probability().alias("p_install"), installed, "held_out")
