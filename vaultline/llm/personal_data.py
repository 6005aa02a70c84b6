"""Find and redact personal data and credentials: exact formats, plus what boosted trees accept.

Generators with high recall propose overlapping spans around anything that
looks like an address, a long number or a key. Spans of the exact formats are
the known cases. All other proposals are unlabelled, not wrong, so the trees
don't see the marks that define the exact formats (country codes, check digits,
the names of credentials) and go by layout and context. A proposal is added if
it scores as high as most known cases do, and if known cases make up at least
half of what scores so. Numbers that only look like cards or phones by chance
are thus left alone where they are common. Everything is built from Spark's own
functions and Spark ML.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.columns import let, running_sum, unused
from vaultline.llm.store import stored

KINDS = ("email", "ip", "card", "phone", "secret")
_EMAIL_KIND, _IP_KIND, _CARD_KIND, _PHONE_KIND, _SECRET_KIND = range(len(KINDS))

# A run of local characters is tried once, from its start or from the end of the
# match before it; the quantifiers never give back, so long runs stay linear.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
# Only whole runs of 14 to 19 digits.
_CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){13,18}+(?![\x20-]?[0-9])"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

_AT = r"\s?(?:@|\(at\)|\[at\])\s?"
_DOT = r"\s?(?:\(dot\)|\[dot\])\s?"
_MIXED = "[A-Za-z][0-9]|[0-9][A-Za-z]"

#: Proposals, each with what is in every match: anything around an at sign, seven or more digits
#: with usual separators, and long runs of letters and digits.
_PROPOSALS = {
    "address": (rf"[^\s@(\[]{{1,64}}+{_AT}[^\s@(\[]{{1,64}}+(?:{_DOT}[A-Za-z0-9-]++)*+", r"@|\(at\)|\[at\]"),
    "number": (r"(?<![A-Za-z0-9])[+(]?[0-9](?:[\x20().-]{0,2}+[0-9]){6,24}+(?![A-Za-z0-9])", "[0-9][^A-Za-z]*[0-9]"),
    "secret": (rf"(?<![A-Za-z0-9_+/-])(?=[A-Za-z0-9_+/-]*?(?:{_MIXED}))[A-Za-z0-9_+/-]{{16,}}+", _MIXED),
}

#: Credentials known by the name before them or by their own prefix.
_NAMED = r"(?i)(?:token|passw(?:or)?d|secret|api[_-]?key|access[_-]?key)[\"']?\s*[:=]\s*[\"']?$"
_PREFIXED = r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36})$"


def _matches(text: Column, pattern: str, guard: str) -> Column:
    """``start, end, match`` of the leftmost non-overlapping matches, in code points; ``guard`` is in every match."""
    found = lambda t: F.regexp_extract_all(t, F.lit(pattern), F.lit(0))

    def place(m: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        steps = let(gaps, lambda g: F.transform(m, lambda x, i: F.get(g, i) + F.length(x)))
        return let(running_sum(steps), lambda ends: F.transform(m, lambda x, i: F.struct((F.get(ends, i) - F.length(x)).alias("start"), F.get(ends, i).alias("end"), x.alias("match"))))

    nothing = F.array().cast("array<struct<start: int, end: int, match: string>>")
    return F.when(text.rlike(guard), let(found(text), lambda m: F.when(F.size(m) > 0, place(m)).otherwise(nothing))).otherwise(nothing)


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(each, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def exact_spans(text: Column) -> Column:
    """``kind, start, end`` of every span in an exact format, by start and then kind."""
    digits = lambda x: F.regexp_replace(x, "[^0-9]", "")
    small = lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.right(part, F.lit(3)).cast("int") <= 255)
    checks = {
        "email": (_EMAIL, "@", lambda x: F.lit(True)),
        "ip": (_IP, r"[0-9]\.[0-9]", lambda x: F.forall(F.split(x, r"\."), small)),
        "card": (_CARD, "[0-9][0-9 -][0-9]", lambda x: _luhn(digits(x))),
        "phone": (_PHONE, r"\+[0-9]", lambda x: F.length(digits(x)).between(10, 15)),
    }

    def found(rank: int, pattern: str, guard: str, ok: Callable[[Column], Column]) -> Column:
        right = F.filter(_matches(text, pattern, guard), lambda x: ok(x["match"]))
        return F.transform(right, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end")))

    return F.array_sort(F.concat(*(found(rank, *checks[kind]) for rank, kind in enumerate(checks))))


def _proposals(text: Column) -> Column:
    """Proposed spans with up to 24 characters of context on either side."""
    around = lambda name: lambda x: F.struct(
        F.lit(name).alias("source"), x["start"].alias("start"), x["end"].alias("end"), x["match"].alias("match"),
        F.substring(text, F.greatest(x["start"] - 23, F.lit(1)), F.least(x["start"], F.lit(24))).alias("before"),
        F.substring(text, x["end"] + 1, F.lit(24)).alias("after"),
    )
    return F.concat(*(F.transform(_matches(text, *how), around(name)) for name, how in _PROPOSALS.items()))


def _layout(match: Column) -> Column:
    """A proposal without what only exact formats have: country codes go, spelled-out marks become plain ones."""
    local = F.regexp_replace(match, r"^\+(?:[0-9]{1,3}(?:[\x20.-]|(?=\()))?\s?", "")
    return F.regexp_replace(F.regexp_replace(local, r"\s?[(\[]at[)\]]\s?", "@"), _DOT, ".")


def _features(rank: Column, layout: Column, before: Column, after: Column) -> dict[str, Column]:
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    # Marks before a credential, as in "key=", are how it is known, and how many digits a random key has means nothing.
    not_secret = lambda value: F.when(rank == _SECRET_KIND, 0.0).otherwise(value)
    return {
        "rank": rank.cast("double"),
        "length": F.length(layout).cast("double"),
        "digits": not_secret(count(layout, "[0-9]")),
        "letters": not_secret(count(layout, r"\p{L}")),
        "capitals": not_secret(count(layout, r"\p{Lu}")),
        "mixed": F.least(count(layout, _MIXED), F.lit(3.0)),
        "dots": count(layout, r"\."),
        "dashes": count(layout, "-"),
        "brackets": count(layout, "[()]"),
        "spaces": count(layout, " "),
        "groups": not_secret(count(layout, "[0-9]+")),
        "last_group": not_secret(F.length(F.regexp_extract(layout, "([0-9]*)$", 1)).cast("double")),
        "before_digits": not_secret(count(before, "[0-9]")),
        "before_marks": not_secret(count(before, r"[=:\"'/#$]")),
        "after_digits": not_secret(count(after, "[0-9]")),
        "after_marks": not_secret(count(after, r"[=:\"'/#$%]")),
    }


def _kind(source: Column, match: Column) -> Column:
    """The index in KINDS that a proposal resembles most."""
    digits = F.length(F.regexp_replace(match, "[^0-9]", ""))
    number = F.when(match.rlike(r"^[0-9]+(\.[0-9]+){3}$"), _IP_KIND).when(~match.rlike(r"^\+|\(") & (digits >= 13), _CARD_KIND).otherwise(_PHONE_KIND)
    return F.when(source == "address", _EMAIL_KIND).when(source == "secret", _SECRET_KIND).otherwise(number)


def _cues(taught: DataFrame, most: int = 500) -> DataFrame:
    """``word, cue``: the words before proposals that tell most about them, and how much likelier known cases make them."""
    known, other = F.sum("label"), F.sum(1 - F.col("label"))
    words = taught.where("word != ''").groupBy("word").agg(known.alias("known"), other.alias("other")).where("known + other >= 10")
    usual = taught.agg(F.log((known + 1) / (other + 1))).first()[0] or 0.0
    told = words.select("word", (F.log((F.col("known") + 1) / (F.col("other") + 1)) - usual).alias("cue"))
    return told.orderBy(F.abs("cue").desc(), "word").limit(most)


def _taught(train: DataFrame, features: list[str]) -> PipelineModel:
    """Boosted trees that tell known cases from other proposals, taught by every row of ``train``."""
    trees = GBTClassifier(labelCol="label", featuresCol="features", maxIter=12, maxDepth=4, maxBins=32, minInstancesPerNode=20, stepSize=0.3, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), trees]).fit(train)


def _accepted(rows: DataFrame, recall: float, precision: float) -> DataFrame:
    """``row, added``: named credentials, and the proposals outside exact spans that score like known cases."""
    one = rows.select("row", "exact", F.explode("proposed").alias("p")).select("row", "exact", "p.*")
    meets = F.exists("exact", lambda x: (x["start"] < F.col("end")) & (F.col("start") < x["end"]))
    one = one.select("row", "source", "start", "end", "match", "before", "after", _kind(F.col("source"), F.col("match")).alias("rank"), meets.alias("meets"))
    named = F.col("before").rlike(_NAMED) | F.col("match").rlike(_PREFIXED)
    secret = F.col("rank") == _SECRET_KIND
    word = F.when(secret, "").otherwise(F.lower(F.regexp_extract("before", r"(\p{L}+)[^\p{L}]*$", 1)))
    features = _features(F.col("rank"), _layout(F.col("match")), F.col("before"), F.col("after"))
    scored = one.where(~(secret & F.col("meets"))).select(
        "row", "start", "end", "rank", "meets",
        F.when(secret, named).otherwise(F.col("meets")).cast("double").alias("label"), word.alias("word"), *(c.alias(n) for n, c in features.items() if n != "rank"),
    )
    scored = stored(scored, "proposals")
    span = F.struct("start", "rank", "end")
    collected = lambda spans: spans.groupBy("row").agg(F.array_sort(F.collect_set(span)).alias("added"))
    certain = scored.where(secret & (F.col("label") == 1)).select("row", "start", "rank", "end")

    if scored.select("label").distinct().count() < 2:
        return collected(certain)
    # Cue words, trees and thresholds each come from every proposal.
    cues = stored(_cues(scored), "cues")
    with_cues = scored.join(F.broadcast(cues), "word", "left").fillna(0.0, ["cue"])  # at most 500 words
    model = _taught(with_cues, [*features, "cue"])
    scores = model.transform(with_cues).withColumn("score", vector_to_array("probability")[1])
    scores = stored(scores.select("row", "start", "rank", "end", "meets", "label", "score"), "scores")

    # For each kind, the score that `recall` of known cases reach, if enough of what reaches it is known.
    low = scores.where("label = 1").groupBy("rank").agg(F.percentile_approx("score", F.lit(1 - recall), F.lit(1000)).alias("limit"))
    limits = scores.join(F.broadcast(low), "rank").where("score >= limit").groupBy("rank", "limit").agg(F.avg("label").alias("right")).where(F.col("right") >= precision)
    # Four dotted numbers that are no address are versions or sections.
    new = scores.where((F.col("label") == 0) & ~F.col("meets") & (F.col("rank") != _IP_KIND))
    new = new.join(F.broadcast(limits), "rank").where("score >= greatest(limit, 0.5)")  # a row for each kind
    return collected(certain.union(new.select("row", "start", "rank", "end")))


def find_personal_data(docs: DataFrame, row: str, recall: float = 0.9, precision: float = 0.5) -> DataFrame:
    """``row, exact, added`` for every row of ``docs``, named by its unique column ``row``.

    Both are arrays of ``start, rank, end``: code points, end exclusive, and
    the kind's index in ``KINDS``. ``exact`` has every span in an exact
    format. ``added`` has credentials that are named as such, and proposals
    that the trees accept; they meet no exact span, but can meet each other. A
    null or empty text has neither. All proposals teach the trees; without
    known and other proposals they accept nothing.
    """
    read = lambda t: F.struct(exact_spans(t).alias("exact"), _proposals(t).alias("proposed"))
    rows = docs.select(F.col(row).alias("row"), let(F.coalesce("text", F.lit("")), read).alias("found")).select("row", "found.*")
    rows = stored(rows, "spans")
    added = _accepted(rows, recall, precision)
    none = F.array().cast("array<struct<start: int, rank: int, end: int>>")
    return rows.select("row", "exact").join(added, "row", "left").select("row", "exact", F.coalesce("added", none).alias("added"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["rank"]), x["start"], x["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of its ``text`` replaced by its kind in square brackets.

    Overlapping spans become one replacement, named by the first. A null text
    stays null; other columns are unchanged.
    """
    row, found = unused(docs, "_row"), unused(docs, "_spans")
    docs = stored(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    spans = find_personal_data(docs, row).select(F.col("row").alias(row), F.array_sort(F.concat("exact", "added")).alias(found)).where(F.size(found) > 0)
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def put(done: Column, x: Column) -> Column:
        piece = F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, x["start"] - done["at"]), F.get(names, x["rank"]))
        return F.struct(F.when(x["start"] >= done["at"], piece).otherwise(done["text"]).alias("text"), F.greatest(done["at"], x["end"]).alias("at"))

    clean = F.aggregate(found, start, put, lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    text = F.when(F.col(found).isNull(), F.col("text")).otherwise(clean)
    return docs.join(spans, row, "left").select(*(text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != row))
