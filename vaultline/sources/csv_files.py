"""Read delivered ``;``-CSV files of the feeds, whatever order each file lists its columns in.

Files lie at ``<root>/YYYY-MM-DD/SSS/<File>.csv``. They are read as numbered
lines (``src_file``, ``src_line``, ``line``), and the values of a line are
bound to the names in the first line of the same file. A file may lack columns
or order them differently; a reader that takes one header for all files would
mix them up. The result has the shape of the feed tables: every value is text.

Line numbers are found without sending a file to one task: Spark splits a
large file into blocks, lines are numbered inside each block, and a block's
offset is the number of lines in the earlier blocks of its file. A record is
one line; fields hold no line breaks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.sources.feeds import Feed, delivery_date, file_stem, header_name

#: A field after its separator: in double quotes, or free of separators.
_FIELD = r';("[^"]*+(?:""[^"]*+)*+"(?=;|$)|[^;]*)'


def read_lines(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """Every line of the files below ``root`` whose names match ``pattern``."""
    text = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).text(root)
    return with_line_numbers(
        text.select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_seq"),
        )
    ).select("src_file", "src_line", "line")


def with_line_numbers(rows: DataFrame) -> DataFrame:
    """Adds ``src_file`` and ``src_line`` from file path, block start and read order."""
    in_block = Window.partitionBy("_path", "_block").orderBy("_seq")
    numbered = rows.withColumn("_n", F.row_number().over(in_block))
    blocks = numbered.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "_path", "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    return numbered.join(offsets, ["_path", "_block"]).select(
        "*",
        F.regexp_extract(F.col("_path"), r"([^/]+/[^/]+/[^/]+)$", 1).alias("src_file"),
        (F.col("_offset") + F.col("_n")).cast("bigint").alias("src_line"),
    )


def split_line(line: Column) -> Column:
    """The fields of a line as text; in quotes, ``;`` is text and ``""`` is one quote."""
    fields = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(_FIELD), F.lit(1))
    quoted = lambda f: (F.length(f) > 1) & f.startswith('"') & f.endswith('"')
    plain = lambda f: F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda f: F.when(quoted(f), plain(f)).otherwise(f))


def feed_rows(lines: DataFrame, feed: Feed) -> DataFrame:
    """Raw rows of a feed from the numbered lines of its files; an absent column is NULL."""
    own = lines.filter(F.col("src_file").endswith(f"/{feed.stem}.csv"))
    names = F.transform(split_line(F.regexp_replace("line", "^\ufeff", "")), header_name)
    headers = own.filter("src_line = 1").select("src_file", names.alias("_names"))
    places = headers.select("src_file", *[F.array_position("_names", n).cast("int").alias(f"_at_{n}") for n in feed.names])
    fields = own.filter("src_line > 1").select("src_file", "src_line", split_line(F.col("line")).alias("_fields"))
    value = lambda n: F.when(F.col(f"_at_{n}") > 0, F.get("_fields", F.col(f"_at_{n}") - 1))
    return fields.join(places, "src_file").select(*[value(n).alias(n) for n in feed.names], "src_file", "src_line")


def read_feed_csv(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Every ``<feed.stem>.csv`` below ``root`` as raw feed rows."""
    return feed_rows(read_lines(spark, root, f"{feed.stem}.csv"), feed)


def scan_feed_csv_files(spark: SparkSession, root: str, feeds: tuple[Feed, ...]) -> DataFrame:
    """Data lines of every feed's files below ``root`` tagged with stem and delivery date."""
    lines = reduce(DataFrame.unionByName, [read_lines(spark, root, f"{feed.stem}.csv") for feed in feeds])
    key = F.col("src_file")
    return lines.filter("src_line > 1").select("src_file", "src_line", file_stem(key).alias("source"), delivery_date(key).alias("delivery_date"))
