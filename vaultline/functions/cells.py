"""Cell rules for delivered feed text.

Every feed value arrives as text. These helpers turn one text column into a
typed column plus a verdict, using only built-in Spark expressions so that
staging stays inside whole-stage code generation.

A cell is *missing* when it is NULL, the empty string or the text ``NA``.
A present cell that does not follow its format is *unparseable*.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no value" in the delivered feeds.
MISSING_TEXTS = ("", "NA")

MISSING = "missing"
UNPARSEABLE = "unparseable"

# Integer cells: optional surrounding white space, digits, optional ".0".
_INT_RE = r"^\s*([0-9]+)(\.0)?\s*$"
# ISO 8601 timestamp: date, 'T' or space, hh:mm[:ss[.fraction]], optional 'Z' or +-hh:mm up to 23:59.
_TS_RE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)"
    r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?$"
)
_ISO_DATE_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_DMY_DATE_RE = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$"
# Decimal with '.' as separator and at most two places.
_DECIMAL2_RE = r"^-?[0-9]+(\.[0-9]{1,2})?$"


def is_missing(raw: Column) -> Column:
    """True when the delivered text counts as no value."""
    return raw.isNull() | raw.isin(*MISSING_TEXTS)


def present(raw: Column) -> Column:
    """The delivered text, or NULL when it counts as missing."""
    return F.when(~is_missing(raw), raw)


def _group(raw: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(raw, pattern, idx)


def parse_integer(raw: Column, spark_type: str = "bigint") -> Column:
    """Digits with optional spaces and '.0', checked to fit ``spark_type``.

    Returns NULL for missing, malformed or out-of-range text. Text that does
    not match gives '' for its digits, which is no number either.
    """
    return _group(raw, _INT_RE, 1).try_cast(spark_type)


def parse_iso_timestamp(raw: Column) -> Column:
    """ISO 8601 date-time converted to a UTC ``timestamp_ntz``.

    A value without an offset is taken as UTC. The fraction is kept to the
    microsecond. Dates or times that do not exist give NULL. The pattern checks
    the shape; the cast reads what stands before the offset. The code of a whole
    row must stay small, or the JVM runs it uncompiled.
    """
    local = F.regexp_extract(raw, _TS_RE, 1).try_cast("timestamp_ntz")
    # Only an offset has a sign there.
    offset = F.when(F.substring(raw, -6, 1).isin("+", "-"), F.substring(raw, -6, 6).try_cast("interval hour to minute"))
    return F.coalesce(local - offset, local)


def _make_date(year: Column, month: Column, day: Column) -> Column:
    return F.try_make_timestamp_ntz(
        year.cast("int"), month.cast("int"), day.cast("int"),
        F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"),
    ).cast("date")


def parse_iso_date(raw: Column) -> Column:
    """Strict ``yyyy-MM-dd`` that exists in the calendar, else NULL."""
    ok = present(raw).rlike(_ISO_DATE_RE)

    def g(i: int) -> Column:
        return _group(raw, _ISO_DATE_RE, i)

    return F.when(ok, _make_date(g(1), g(2), g(3)))


def parse_dmy_date(raw: Column) -> Column:
    """Strict day.month.year (one or two digit day and month), else NULL."""
    ok = present(raw).rlike(_DMY_DATE_RE)

    def g(i: int) -> Column:
        return _group(raw, _DMY_DATE_RE, i)

    return F.when(ok, _make_date(g(3), g(2), g(1)))


def parse_decimal2(raw: Column, spark_type: str = "decimal(12,2)") -> Column:
    """Decimal text with '.' and at most two places that fits ``spark_type``."""
    return F.when(present(raw).rlike(_DECIMAL2_RE), raw).try_cast(spark_type)


def verdict(raw: Column, parsed: Column, required: bool, lenient: bool = False) -> Column:
    """'missing', 'unparseable' or NULL (accepted) for one cell.

    ``lenient`` cells never reject: a bad value simply becomes NULL.
    """
    missing = F.when(is_missing(raw), F.lit(MISSING))
    if lenient:
        return missing if required else F.lit(None).cast("string")
    if required:
        return F.coalesce(missing, F.when(parsed.isNull(), F.lit(UNPARSEABLE)))
    return F.when(parsed.isNull() & ~is_missing(raw), F.lit(UNPARSEABLE))
