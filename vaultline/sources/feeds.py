"""The six delivered advertising feeds: their layout, raw headers and typing rules.

A feed row carries its business columns as raw text plus two provenance
columns: ``src_file`` (object key ``YYYY-MM-DD/SSS/<File>.csv``) and
``src_line`` (line number in that file, the header being line 1). The first
path segment is the delivery date; each delivery date is one load whose load
time is that date at 03:00:00 UTC.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Hour of day at which a delivery date's load runs.
LOAD_HOUR = 3
PROVENANCE = ("src_file", "src_line")


@dataclass(frozen=True)
class FeedColumn:
    """One business column: its name, raw CSV header and typing rule.

    ``kind`` is one of ``text``, ``int``, ``bigint``, ``smallint``,
    ``timestamp``, ``date``, ``dmy_date`` or ``decimal2``.
    """

    name: str
    kind: str = "text"
    header: str | None = None
    required: bool = False
    lenient: bool = False

    @property
    def raw_header(self) -> str:
        return self.header or self.name

    @property
    def can_fail(self) -> bool:
        """Whether some text in this column rejects its row."""
        return self.required or not (self.lenient or self.kind == "text")


@dataclass(frozen=True)
class Feed:
    """A delivered feed: file stem, table name and ordered business columns."""

    stem: str
    table: str
    columns: tuple[FeedColumn, ...]
    # Columns that must be non-NULL to survive cleansing.
    cleanse_required: tuple[str, ...] = field(default=())

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> FeedColumn:
        return next(c for c in self.columns if c.name == name)


SHOWS = Feed(
    "Fct_banners_show", "banner_shows",
    (
        FeedColumn("banner_id", "int"),
        FeedColumn("campaign_id", "int"),
        FeedColumn("user_id", "bigint"),
        FeedColumn("timestamp", "timestamp"),
        FeedColumn("placement", header="placement (сайт/приложение/соцсеть)"),
        FeedColumn("device_type"),
        FeedColumn("os"),
        FeedColumn("geo"),
        FeedColumn("is_clicked", "smallint", header="is_clicked (0/1)"),
    ),
    cleanse_required=("banner_id", "campaign_id", "user_id", "timestamp", "geo", "os"),
)

ACTIONS = Feed(
    "Fct_actions", "banner_actions",
    (
        FeedColumn("user_id", "bigint"),
        FeedColumn("session_start", "timestamp"),
        FeedColumn("actions", header="actions (регистрация, первый заказ и т.д.)"),
    ),
    cleanse_required=("user_id", "session_start"),
)

INSTALLS = Feed(
    "Installs", "app_installs",
    (
        FeedColumn("user_id", "bigint", required=True),
        FeedColumn("install_timestamp", "timestamp", required=True),
        FeedColumn("source", header="source (баннер / органика / другое)", required=True),
    ),
    cleanse_required=("user_id", "install_timestamp", "source"),
)

USERS = Feed(
    "CD_user", "ad_users",
    (
        FeedColumn("user_id", "bigint", header="User_id"),
        FeedColumn("segment"),
        FeedColumn("tariff"),
        FeedColumn("date_create", "date"),
        FeedColumn("date_end", "date", lenient=True),
    ),
    cleanse_required=("user_id",),
)

BANNERS = Feed(
    "CD_banner", "ad_banners",
    (
        FeedColumn("banner_id", "int"),
        FeedColumn("creative_type", header="creative_type (статика/видео/анимация)"),
        FeedColumn("message", header="message (сообщение на баннере)"),
        FeedColumn("size"),
        FeedColumn("target_audience_segment"),
    ),
    cleanse_required=("banner_id",),
)

CAMPAIGNS = Feed(
    "CD_campaign", "ad_campaigns",
    (
        FeedColumn("campaign_id", "int", required=True),
        FeedColumn("daily_budget", "decimal2", required=True),
        FeedColumn("start_date", "dmy_date", required=True),
        FeedColumn("end_date", "dmy_date", required=True),
    ),
    cleanse_required=("campaign_id", "daily_budget", "start_date", "end_date"),
)

FEEDS: tuple[Feed, ...] = (SHOWS, ACTIONS, INSTALLS, USERS, BANNERS, CAMPAIGNS)
FEEDS_BY_STEM = {f.stem: f for f in FEEDS}
FEEDS_BY_TABLE = {f.table: f for f in FEEDS}


# Business columns of all feeds, in feed order.
ALL_COLUMNS = tuple(dict.fromkeys(name for feed in FEEDS for name in feed.names))


def header_name(header: Column) -> Column:
    """The column a raw CSV header names: no byte-order mark, no note in parentheses, lower case."""
    return F.lower(F.regexp_replace(header, "^\ufeff|\\s*\\(.*\\)\\s*$", ""))


def file_stem(src_file: Column) -> Column:
    """Last path segment without the ``.csv`` extension."""
    return F.regexp_extract(src_file, r"([^/]+?)(\.csv)?$", 1)


def delivery_date(src_file: Column) -> Column:
    """The delivery date named by the first path segment."""
    return F.try_to_date(F.substring_index(src_file, "/", 1), "yyyy-MM-dd")


def shard(src_file: Column) -> Column:
    """The second path segment (the delivery shard)."""
    return F.regexp_extract(src_file, r"^[^/]*/([^/]*)/", 1)


def load_time(day: Column) -> Column:
    """The load time of a delivery date: that day at 03:00:00."""
    return F.timestamp_add("HOUR", F.lit(LOAD_HOUR), day.cast("timestamp_ntz"))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Raw rows of a feed table: business text columns and provenance."""
    return read_table(spark, root, feed.table).select(*feed.names, *PROVENANCE)


def for_delivery(raw: DataFrame, day: str) -> DataFrame:
    """Rows of the files delivered on ``day`` (``src_file`` starts with it).

    Written as a prefix test so the filter reaches the Parquet scan.
    """
    return raw.filter(F.col("src_file").startswith(f"{day}/"))


def delivered_through(raw: DataFrame, day: str) -> DataFrame:
    """Rows of files delivered on or before ``day``.

    Object keys start with the ISO delivery date, so a string bound on
    ``src_file`` is exact and reaches the Parquet scan as a pushed filter.
    """
    return raw.filter(F.col("src_file") < f"{day}/\uffff")
