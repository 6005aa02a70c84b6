"""Text normalisation used by the geography reports.

Spark has no built-in Unicode normalisation, so NFC runs in a vectorised
pandas UDF. Callers apply it to *distinct* values only (see
``operators.shows.city_lookup``), so Python sees each spelling once however
many rows carry it.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each string; NULL stays NULL."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


# Leading or trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """The text without leading or trailing white space of any kind."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def city_key(geo: Column) -> Column:
    """Normalised city: NFC, trimmed, lower case, 'ё' written as 'е'."""
    return F.replace(F.lower(strip_space(nfc(geo))), F.lit("ё"), F.lit("е"))


def clean_label(col: Column) -> Column:
    """Trimmed, lower-cased label used to group free-text categories."""
    return F.lower(strip_space(col))
