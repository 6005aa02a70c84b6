"""Cell rules and staging verdicts on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from vaultline.functions import cells
from vaultline.operators.staging import rejected_rows, staged_rows
from vaultline.sources import feeds as fd


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("x")).first()["x"]


def test_integers(spark):
    cases = {
        "42": 42, " 42 ": 42, "42.0": 42, "007": 7, "": None, "NA": None, None: None,
        "4.2": None, "42.00": None, "-1": None, "1e3": None, "  ": None,
    }
    for raw, want in cases.items():
        assert _one(spark, lambda c: cells.parse_integer(c, "int"), raw) == want, raw


def test_integer_range(spark):
    assert _one(spark, lambda c: cells.parse_integer(c, "int"), "2147483648") is None
    assert _one(spark, lambda c: cells.parse_integer(c, "bigint"), "9999999999") == 9999999999
    assert _one(spark, lambda c: cells.parse_integer(c, "smallint"), "2") == 2


def test_timestamps_convert_to_utc(spark):
    cases = {
        "2024-03-05 10:22:31": dt.datetime(2024, 3, 5, 10, 22, 31),
        "2024-03-05T10:22:31.123Z": dt.datetime(2024, 3, 5, 10, 22, 31, 123000),
        "2024-03-05T10:22:31+03:00": dt.datetime(2024, 3, 5, 7, 22, 31),
        "2024-03-01T01:00:00+03:00": dt.datetime(2024, 2, 29, 22, 0, 0),
        "2024-03-05T10:22:31-02:30": dt.datetime(2024, 3, 5, 12, 52, 31),
        "2024-03-05 10:22": dt.datetime(2024, 3, 5, 10, 22),
        "05.03.2024 10:22": None,
        "2024-03-05 10:22:31 junk": None,
        "2024-02-30 10:00:00": None,
        "2024-03-05 24:00:00": None,
        "2024-03-05 10:00:60": None,
        "NA": None,
    }
    for raw, want in cases.items():
        assert _one(spark, cells.parse_iso_timestamp, raw) == want, raw


def test_dates(spark):
    assert _one(spark, cells.parse_iso_date, "2024-02-29") == dt.date(2024, 2, 29)
    assert _one(spark, cells.parse_iso_date, "2023-02-29") is None
    assert _one(spark, cells.parse_iso_date, "2023-13-45") is None
    assert _one(spark, cells.parse_iso_date, "2024-3-5") is None
    assert _one(spark, cells.parse_dmy_date, "5.3.2024") == dt.date(2024, 3, 5)
    assert _one(spark, cells.parse_dmy_date, "05.03.2024") == dt.date(2024, 3, 5)
    assert _one(spark, cells.parse_dmy_date, "31.02.2024") is None
    assert _one(spark, cells.parse_dmy_date, "2024-03-05") is None


def test_budgets(spark):
    assert _one(spark, cells.parse_decimal2, "175071.43") == decimal.Decimal("175071.43")
    assert _one(spark, cells.parse_decimal2, "100.5") == decimal.Decimal("100.50")
    assert _one(spark, cells.parse_decimal2, "100,50") is None
    assert _one(spark, cells.parse_decimal2, "1.005") is None
    assert _one(spark, cells.parse_decimal2, "12345678901.00") is None


def _shows(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in fd.SHOWS.names) + ", src_file string, src_line bigint")


def test_staging_rejects_first_failing_column(spark):
    day = "2024-03-02/000/Fct_banners_show.csv"
    # Made-up show rows: one clean, one with two bad cells, one with missing values.
    rows = [
        ("1", "7", "10", "2024-03-01 10:00:00", "сайт", "phone", "iOS", "Казань", "1", day, 2),
        ("x", "7", "10", "bad", "сайт", "phone", "iOS", "Казань", "0", day, 3),
        ("NA", "", None, "2024-03-01 10:00:00", "", "phone", "NA", "Казань", "2", day, 4),
    ]
    raw = _shows(spark, rows)
    staged = {r["src_line"]: r for r in staged_rows(raw, fd.SHOWS).collect()}
    assert set(staged) == {2, 4}
    assert staged[2]["load_ts"] == dt.datetime(2024, 3, 2, 3, 0)
    assert staged[4]["banner_id"] is None and staged[4]["placement"] is None and staged[4]["os"] is None
    assert staged[4]["is_clicked"] == 2
    rejects = rejected_rows(raw, fd.SHOWS).collect()
    assert [(r["src_line"], r["column_name"], r["reason"], r["raw_value"]) for r in rejects] == [
        (3, "banner_id", "unparseable", "x")
    ]


def test_required_columns_reject_missing(spark):
    # Made-up install rows.
    rows = [("10", "2024-03-01 10:00:00", "", "2024-03-02/000/Installs.csv", 2),
            ("10", "2024-03-01 10:00:00", "баннер", "2024-03-02/000/Installs.csv", 3)]
    raw = spark.createDataFrame(rows, "user_id string, install_timestamp string, source string, src_file string, src_line bigint")
    rejects = rejected_rows(raw, fd.INSTALLS).collect()
    assert [(r["column_name"], r["reason"], r["raw_value"]) for r in rejects] == [("source", "missing", "")]


def test_lenient_end_date(spark):
    # Made-up user rows: a bad end date is dropped to NULL, a bad creation date rejects.
    rows = [("1", "mass", "basic", "2024-01-01", "junk", "2024-03-01/000/CD_user.csv", 2),
            ("2", "mass", "basic", "2023-13-45", None, "2024-03-01/000/CD_user.csv", 3)]
    raw = spark.createDataFrame(rows, "user_id string, segment string, tariff string, date_create string, date_end string, src_file string, src_line bigint")
    staged = staged_rows(raw, fd.USERS).collect()
    assert [(r["user_id"], r["date_end"]) for r in staged] == [(1, None)]
    assert [r["column_name"] for r in rejected_rows(raw, fd.USERS).collect()] == ["date_create"]


def test_a_line_break_after_a_timestamp_is_no_part_of_it(spark):
    """Texts made up for the test."""
    rows = spark.createDataFrame([("2024-03-01T10:11:12.5\n",), ("2024-03-01T10:11:12.5+03:00",)], "raw string")
    got = [r[0] for r in rows.select(cells.parse_iso_timestamp(F.col("raw")).cast("string")).collect()]
    assert got == ["2024-03-01 10:11:12.5", "2024-03-01 07:11:12.5"]
