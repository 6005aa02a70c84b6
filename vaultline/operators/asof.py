"""As-of join: for each row, the nearest row of the same key before or after it.

A window over a whole key would send a very active user's history to one task.
Rows are therefore matched within (key, hour) first; what an hour holds is then
one row per hour, and a window over those, bounded by the time covered, carries
the nearest match over hours that have none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def nearest(left: DataFrame, right: DataFrame, key: str, time: str, match: Column, before: bool = True) -> DataFrame:
    """``left`` with ``match``: a struct made of a ``right`` row at or before ``time``, or NULL.

    ``match`` is an expression over ``right`` whose first field is the row's
    time; the greatest such struct is taken, so its further fields settle ties.
    With ``before=False`` it is the smallest one at or after ``time``. Rows with
    a NULL key or time find nothing and are kept.
    """
    best, order = (F.max, F.asc) if before else (F.min, F.desc)
    rows = left.select(F.col(key).alias("_key"), F.col(time).alias("_at"), F.struct(*left.columns).alias("_row"))
    found = right.select(F.col(key).alias("_key"), match.alias("match"))
    found = found.withColumn("_at", F.col("match")[found.schema["match"].dataType.names[0]]).filter("_at is not null")
    found = found.join(rows.select("_key").distinct(), "_key", "left_semi")
    points = rows.unionByName(found, allowMissingColumns=True).withColumn("_hour", F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("_at")))

    within = Window.partitionBy("_key", "_hour").orderBy(order("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = points.withColumn("match", best("match").over(within)).filter("_row is not null")
    earlier = Window.partitionBy("_key").orderBy(order("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = points.groupBy("_key", "_hour").agg(best("match").alias("_match")).withColumn("_match", best("_match").over(earlier))
    hours = hours.select(F.col("_key").alias("_k"), F.col("_hour").alias("_h"), "_match")
    joined = placed.join(hours, (F.col("_key") == F.col("_k")) & (F.col("_hour") == F.col("_h")), "left")
    usable = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    return joined.select("_row.*", F.when(usable, F.coalesce("match", "_match")).alias("match"))
