"""A web archive that stores each distinct payload once.

``payloads`` holds every distinct payload under its SHA-256; ``headers`` holds
the exact header bytes of every record and the key of its payload. A join of
the two gives the original records back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(hexadecimal: Column) -> Column:
    """Base32 of a 40-digit hexadecimal number."""
    fives = [F.lpad(F.conv(F.substring(hexadecimal, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*fives), _DIGITS, _BASE32)


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", revisit_from: int = 0) -> None:
    """Write a record for each row of ``page_id, url, html``; null ``html`` is an empty payload.

    Of records with equal payloads of ``revisit_from`` bytes or more, the one
    with the largest ``page_id`` is the response and the others revisit it.
    Rows that share that largest ``page_id`` are all responses, and so are
    rows without a ``page_id`` unless some equal payload has one. A null
    ``url`` leaves its header line out. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload")).withColumn("payload_key", F.sha2("payload", 256))

    own = F.struct(F.octet_length("payload"), F.xxhash64("payload"))
    stored = keyed.groupBy("payload_key").agg(F.first("payload").alias("payload"), F.min(own).alias("a"), F.max(own).alias("b"))
    clash = F.raise_error(F.concat(F.lit("two payloads share the digest "), F.col("payload_key")))
    stored.select("payload_key", F.when(F.col("a") == F.col("b"), F.col("payload")).otherwise(clash.cast("binary")).alias("payload")).write.parquet(f"{path}/payloads")

    slim = keyed.select("page_id", "url", "payload_key", F.octet_length("payload").alias("size"), F.sha1("payload").alias("sha1"))
    first = slim.groupBy("payload_key").agg(F.max("page_id").alias("refers_to"))
    records = slim.join(first, "payload_key")
    again = F.coalesce((F.col("size") >= revisit_from) & ~F.col("page_id").eqNullSafe(F.col("refers_to")), F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    uri = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    address = F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")
    header = F.concat_ws(
        "",
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", uri(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", address),
        F.when(again, line("WARC-Refers-To", uri(F.col("refers_to")))),
        F.when(again, line("WARC-Profile", F.lit(_IDENTICAL))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("sha1")))),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(again, F.lit(0)).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"),
    )
    records.select("payload_key", header.cast("binary").alias("header")).write.parquet(f"{path}/headers")


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, record_type, refers_to, payload_key, header`` of every record, read from its header bytes."""
    text = F.col("header").cast("string")
    page = lambda name: F.regexp_extract(text, rf"\r\n{name}: <urn:page:(-?\d+)>\r\n", 1)
    number = lambda found: F.when(found != "", found).cast("bigint")
    return spark.read.schema("payload_key string, header binary").parquet(f"{path}/headers").select(
        number(page("WARC-Record-ID")).alias("page_id"),
        F.regexp_extract(text, r"\r\nWARC-Type: (\w+)\r\n", 1).alias("record_type"),
        number(page("WARC-Refers-To")).alias("refers_to"),
        "payload_key",
        "header",
    )


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """``payload_key, payload`` of every distinct payload; one that no longer has its digest stops the read."""
    bad = F.raise_error(F.concat(F.lit("damaged payload "), F.col("payload_key"))).cast("binary")
    rows = spark.read.schema("payload_key string, payload binary").parquet(f"{path}/payloads")
    return rows.select("payload_key", F.when(F.sha2("payload", 256) == F.col("payload_key"), F.col("payload")).otherwise(bad).alias("payload"))


def rebuild_records(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, record`` with the whole bytes of every record; a revisit has no payload of its own."""
    headers, payloads = read_headers(spark, path), read_payloads(spark, path)
    ends = F.lit("\r\n\r\n").cast("binary")
    whole = headers.where("record_type = 'response'").join(payloads, "payload_key").select("page_id", F.concat("header", "payload", ends).alias("record"))
    return whole.union(headers.where("record_type = 'revisit'").select("page_id", F.concat("header", ends)))
