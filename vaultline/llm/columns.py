"""Column helpers that stay inside Spark's own expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: U+0020 and U+0009 to U+000D.
SPACES = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_sum(numbers: Column) -> Column:
    """Sums of an array's first 1, 2, 3 ... numbers, each pass reaching twice as far back."""
    steps = F.array(*(F.lit(1 << k) for k in range(30)))

    def double(a: Column, step: Column) -> Column:
        return F.when(step < F.size(a), F.transform(a, lambda x, i: x + F.coalesce(F.get(a, i - step), F.lit(0)))).otherwise(a)

    return F.aggregate(steps, numbers, double)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
