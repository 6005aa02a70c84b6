"""Table writers: replacement of delivery dates and counted appends.

A dated table is a Parquet folder partitioned by ``delivery_date``. Replacing
dates rewrites only their partitions: Spark writes the new files aside and
swaps partitions when the job commits, so a failed write leaves the previous
rows in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DAY = "delivery_date"


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, on any Hadoop-supported file system."""
    folder, fs = _folder(spark, path)
    return bool(fs.exists(folder))


def _stored_days(spark: SparkSession, path: str) -> set[str]:
    folder, fs = _folder(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    return {n.removeprefix(f"{DAY}=") for n in names if n.startswith(f"{DAY}=")}


def replace_dates(rows: DataFrame, path: str, day: str | None = None) -> DataFrame:
    """Replace one delivery date of a dated table, or all of them; return the table.

    ``rows`` has a ``delivery_date`` column. A date that is loaded again and has
    no rows any more ends up empty instead of keeping its old rows.
    """
    spark, seen = rows.sparkSession, Observation()
    # A task sorts its rows by date to write them, so tasks are first made even in size.
    even = rows.hint("rebalance", DAY)
    even.observe(seen, F.collect_set(F.col(DAY).cast("string")).alias("days")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(DAY).parquet(path)
    stored = _stored_days(spark, path)
    empty = rows.drop(DAY).limit(0)
    for old in (stored & {day} if day else stored) - set(seen.get["days"]):
        empty.write.mode("overwrite").parquet(f"{path}/{DAY}={old}")
    return read_table(spark, path, rows.schema)


def append_counted(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Append ``df`` to ``path`` and return how many rows were written.

    The count is observed while writing, so the rows are computed once.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    # Hash keys are hexadecimal text, which zstd halves and the default codec doesn't.
    writer = observed.write.mode("append").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by these helpers; one without any row has no files to take its columns from."""
    return spark.read.schema(schema).parquet(path)
