"""A bounded sample of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def draw(labels: DataFrame, label: str, usable: Column, bound: int) -> DataFrame:
    """At most about ``bound`` rows ``doc_id, label, weight`` of each label (0 or 1) among the usable ones.

    ``weight`` is how many labelled rows a drawn one stands for. Rows without
    an id or a label are left out; of rows that share an id one is taken.
    """
    known = labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    known = known.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max(label).cast("int").alias("label"))
    rates = {r["label"]: min(1.0, bound / r["n"]) for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    rate = F.when(F.col("label") == 1, rates.get(1, 1.0)).otherwise(rates.get(0, 1.0))
    dice = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return known.where(dice < rate).select("doc_id", "label", (1 / rate).alias("weight"))
