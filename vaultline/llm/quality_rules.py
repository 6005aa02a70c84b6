"""Quality rules whose limits follow each language and source.

A rule compares a rate of a text with the usual rates of its (language,
source) group, held near those of the language and of the whole corpus. The
quantiles come from a mergeable KLL sketch for each task, so a source with a
third of all rows costs one small sketch a task.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.columns import SPACES, let, unused
from vaultline.llm.store import stored

#: Each rate, the least distance from its group's upper quartile that counts as unusual, and what it catches.
RATES = {
    "symbol_rate": 0.02,  # symbols for each character of a word: debris of markup
    "repeat_rate": 0.20,  # words in repeated 3-word windows: looping text
    "dup_line_rate": 0.40,  # lines equal to an earlier line: menus and footers
    "capital_rate": 0.30,  # capitals among characters of words: shouting
}


def _repeated_words(words: Column) -> Column:
    """Words inside any window of three successive words that the array has twice or more."""
    codes = lambda w: F.transform(w, lambda x: F.xxhash64(x))
    windows = lambda h: F.transform(
        F.slice(h, F.lit(1), F.greatest(F.size(h) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))
    )

    def count(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("code"), i.alias("at"))))
        same = lambda p, x, i: F.coalesce(F.get(p, i)["code"] == x["code"], F.lit(False))
        twice = lambda p: F.filter(p, lambda x, i: same(p, x, i - 1) | same(p, x, i + 1))
        places = let(placed, lambda p: F.sort_array(F.transform(twice(p), lambda x: x["at"])))
        step = lambda at: F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
        return let(places, lambda at: F.aggregate(step(at), F.lit(0), lambda total, x: total + x))

    return let(
        let(codes(words), windows),
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(count(w)),
    )


def measure(text: Column) -> Column:
    """Counts of a text as a struct; a null text counts as empty."""

    def counts(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        words = F.array_remove(F.split(t, f"{SPACES}+", -1), "")
        return let(
            words,
            lambda w: F.struct(
                F.size(w).cast("bigint").alias("n_words"),
                F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
                F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
                let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
                let(lines, F.size).cast("bigint").alias("n_lines"),
                _repeated_words(w).cast("bigint").alias("n_repeat_words"),
                F.regexp_count(t, F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
            ),
        )

    return let(F.coalesce(text, F.lit("")), counts)


def base_failed(m: Column) -> Column:
    """Too short to judge, or mostly repeating itself."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def _rates(m: Column) -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(m[part].cast("double"), m[whole]), F.lit(0.0))
    return {
        "symbol_rate": share("n_symbols", "word_chars"),
        "repeat_rate": share("n_repeat_words", "n_words"),
        "dup_line_rate": share("n_dup_lines", "n_lines"),
        "capital_rate": share("n_capitals", "word_chars"),
    }


def limits(measured: DataFrame, m: str, spread: float = 3.0, few: int = 20) -> DataFrame:
    """The upper limit of each rate for every ``lang, source`` group (nulls are a group too).

    A limit is the upper quartile plus the larger of ``spread`` times the
    distance between the quartiles and the rate's least distance. Rows that
    fail the base rules don't take part.

    Junk must not set its own limit: a source's limit stays within half a
    least distance of its language's, and a language's of the whole corpus's.
    Groups of less than ``few`` rows take the wider limit; so does a small
    corpus, whose wider limit is the least distance alone. For the corpus the
    upper quartile is mirrored from the lower half, which junk hardly reaches.
    """
    rates = _rates(F.col(m))
    by_source = stored(
        measured.where(~base_failed(F.col(m))).groupBy("lang", "source").agg(*(F.kll_sketch_agg_double(rate).alias(name) for name, rate in rates.items())),
        "sketches",
    )
    merged = [F.kll_merge_agg_double(name).alias(name) for name in RATES]
    by_lang = stored(by_source.groupBy("lang").agg(*merged), "sketches")
    at = lambda name, q: F.kll_sketch_get_quantile_double(name, F.lit(q))
    enough = lambda name: F.kll_sketch_get_n_double(name) >= few

    def whole(name: str, least: float) -> Column:
        half = at(name, 0.5) - at(name, 0.25)
        return F.when(enough(name), at(name, 0.5) + half + F.greatest(2 * spread * half, F.lit(least))).otherwise(F.lit(least))

    def within(name: str, least: float, wider: Column) -> Column:
        own = at(name, 0.75) + F.greatest(spread * (at(name, 0.75) - at(name, 0.25)), F.lit(least))
        return F.when(enough(name), F.least(own, wider + least / 2)).otherwise(wider)

    corpus = by_lang.agg(*merged).select(*(whole(name, least).alias(f"_all_{name}") for name, least in RATES.items()))
    langs = by_lang.crossJoin(F.broadcast(corpus)).select(  # one row
        F.col("lang").alias("_lang"), *(within(name, least, F.col(f"_all_{name}")).alias(f"_wide_{name}") for name, least in RATES.items())
    )
    return by_source.join(langs, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "_lang", F.col("source").alias("_source"), *(within(name, least, F.col(f"_wide_{name}")).alias(f"_{name}") for name, least in RATES.items())
    )


def judge(measured: DataFrame, m: str, keep: str) -> DataFrame:
    """Add boolean ``keep``: false if the base rules fail or a rate is over its group's limit."""
    bounds = limits(measured, m)
    rates = _rates(F.col(m))
    usual = reduce(lambda a, b: a & b, (rates[name] <= F.col(f"_{name}") for name in RATES))
    group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    judged = measured.join(bounds, group, "left").withColumn(keep, ~base_failed(F.col(m)) & F.coalesce(usual, F.lit(True)))
    return judged.select(*measured.columns, keep)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``text, lang, source`` and any others) that pass, unchanged."""
    m = unused(docs, "_measures")
    keep = unused(docs, "_keep")
    return judge(docs.withColumn(m, measure(F.col("text"))), m, keep).where(keep).select(*docs.columns)
