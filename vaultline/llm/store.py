"""Intermediate tables, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.session import run_dir

#: Spark then deletes the shuffle files of a query when the query ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back; what was shuffled for it is not needed any more."""
    spark = df.sparkSession
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage: a lost executor repeats no earlier work, and rows that
    depend on task numbers or tie order stay as first written.
    """
    return _written(df, run_dir(df.sparkSession, purpose))


class Scratch:
    """Stored tables that are deleted together, as soon as what is made of them is stored elsewhere."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark, self._path = spark, run_dir(spark, purpose)

    def __enter__(self) -> Scratch:
        return self

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``stored``, until the end of the ``with`` block."""
        return _written(df, f"{self._path}/{name}")

    def __exit__(self, *_: object) -> None:
        folder = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
        folder.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
