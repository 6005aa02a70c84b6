"""Reading delivered CSV files: an exact round trip of the feed tables."""

from __future__ import annotations

import csv
import os

from pyspark.sql import functions as F

from vaultline.sources import feeds as fd
from vaultline.sources.csv_files import read_feed_csv, scan_feed_csv_files


def _write_files(spark, small, feed, root, bom=False):
    """Write one CSV file per src_file from the feed table, header first."""
    rows = fd.read_feed(spark, small, feed).orderBy("src_file", "src_line").collect()
    files = {}
    for r in rows:
        files.setdefault(r["src_file"], []).append(r)
    for key, items in files.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            header = [c.raw_header for c in feed.columns]
            if bom:
                header[0] = "\ufeff" + header[0]
            fh.write(";".join(header) + "\n")
            w = csv.writer(fh, delimiter=";", quotechar='"', lineterminator="\n")
            for r in items:
                w.writerow(["" if r[c] is None else r[c] for c in feed.names])
    return len(rows)


def test_campaign_csv_round_trip(spark, small, scratch):
    n = _write_files(spark, small, fd.CAMPAIGNS, scratch, bom=True)
    got = read_feed_csv(spark, scratch, fd.CAMPAIGNS)
    want = fd.read_feed(spark, small, fd.CAMPAIGNS)
    # CSV has no NULL: an empty field reads back as NULL, so compare texts with NULL as ''.
    cols = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in fd.CAMPAIGNS.names] + ["src_file", "src_line"]
    assert got.count() == n
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
    assert want.select(cols).exceptAll(got.select(cols)).count() == 0


def test_line_numbers_across_blocks(spark, small, scratch):
    """Small blocks force several splits per file; line numbers stay exact."""
    _write_files(spark, small, fd.SHOWS, scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_feed_csv(spark, scratch, fd.SHOWS)
        want = fd.read_feed(spark, small, fd.SHOWS)
        keys = ["src_file", "src_line", F.coalesce(F.col("user_id"), F.lit("")).alias("user_id")]
        assert got.select(keys).exceptAll(want.select(keys)).count() == 0
        assert want.select(keys).exceptAll(got.select(keys)).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    tagged = scan_feed_csv_files(spark, scratch, (fd.SHOWS,))
    assert tagged.filter(F.col("delivery_date").isNull()).count() == 0
