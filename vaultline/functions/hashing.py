"""Hash keys and change hashes for Data Vault tables.

``hash_key`` is the lower-hex MD5 of the parts' canonical texts joined by
``||``; one NULL part makes the key NULL. ``hash_diff`` is the same with every
NULL part written as the empty string. Nothing is trimmed, case folded or
escaped, so the keys match any other system that hashes the same texts.

Canonical texts:

* integers and decimals: their decimal text (a decimal keeps its scale, ``100.50``);
* dates: ``yyyy-MM-dd``;
* timestamps (UTC ``timestamp_ntz``): ``yyyy-MM-dd HH:mm:ss``, then ``.`` and the
  fraction without trailing zeros when it is not zero, then ``+00``;
* strings: as they are, hashed as UTF-8.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

SEPARATOR = "||"
# Suffix of a timestamp's text: every stored time is UTC.
UTC_SUFFIX = "+00"


def ts_text(ts: Column) -> Column:
    """Canonical text of a UTC timestamp (Spark trims trailing fraction zeros)."""
    return F.concat(ts.cast("timestamp_ntz").cast("string"), F.lit(UTC_SUFFIX))


def as_text(col: Column | str, data_type: DataType | None = None) -> Column:
    """Canonical text of one part; timestamps need their type to be passed."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return ts_text(c)
    return c.cast("string")


def hash_key(*parts: Column) -> Column:
    """MD5 of the parts joined by ``||``; NULL when any part is NULL."""
    joined = [parts[0]]
    for p in parts[1:]:
        joined += [F.lit(SEPARATOR), p]
    return F.md5(F.concat(*joined))


def packed_key(key: Column) -> Column:
    """A hash key in half its bytes, for grouping and joining; any other text stays distinct from all others."""
    other = F.encode(F.concat(F.lit("-" * 32), key), "UTF-8")
    return F.when(key.rlike("^[0-9a-f]{32}\\z"), F.unhex(key)).otherwise(other)


def hash_diff(*parts: Column) -> Column:
    """MD5 of the parts joined by ``||`` with NULL written as ''."""
    return hash_key(*[F.coalesce(p, F.lit("")) for p in parts])
