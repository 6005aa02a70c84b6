"""Search, fingerprints and manifests against brute force, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vaultline.llm import fingerprints, manifest, search

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, rank int, siblings string, print int"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefgh") + rng.choice("xyz") * rng.randint(1, 3) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, null and empty texts, repeated and missing ids, and columns named like results."""
    texts = [words(1, 200), words(1, 200), words(1, 200) + " end", None, "", " \n", "one", "One two", "É é-É 12_34", "long " * 300_000, *(words(s, 40) for s in range(2, 22))]
    found = [(i, t, ("en", "de", None)[i % 3], None if i % 4 == 0 else "web", None if i % 5 == 0 else i, 1, "x", 2) for i, t in enumerate(texts)]
    return [*found, (None, "one two three", "en", "web", 1, 1, "x", 2), (5, "other text", "fr", None, 2, 1, "x", 2), (6, "one", "en", None, 2, 1, "x", 2)]


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def node(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def plain_leaf(row: tuple, more: int = 0) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    values = (doc_id, source, lang, None if n_chars is None else n_chars + more, text)
    return node("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_root(level: list[str]) -> str:
    while len(level) > 1:
        level = [node(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0]


@pytest.mark.parametrize("levels", [1, 3, 12])
def test_manifest_root_and_proofs(spark, docs, rows, levels):
    proofs = manifest.folded(manifest.manifest(docs, {"n_chars": F.when(F.col("doc_id") == 7, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}, levels))
    found = proofs.collect()
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, lang or ""))
    subroots = []
    for lang in order:
        ranked = sorted(trees[lang], key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))
        subroots.append(plain_root([plain_leaf(r) for r in ranked]))
    assert {r["root"].hex() for r in found} == {plain_root(subroots)}
    assert {r["subroot"].hex() for r in found} == set(subroots)
    assert Counter((r["doc_id"], r["leaf"].hex()) for r in found) == Counter((r[0], plain_leaf(r)) for r in rows)
    assert all((r["folded_root"] == r["root"]) == (r["doc_id"] != 7) for r in found)


def test_manifest_of_one_row_and_of_none(docs):
    one = manifest.manifest(docs.where("doc_id = 7")).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["siblings"] == b"" and one["turns"] == ""
    assert manifest.folded(manifest.manifest(docs.limit(0))).count() == 0


def plain_print(text: str | None) -> int:
    found = [w for w in re.split(rb"[\x20\x09-\x0D]+", (text or "").encode().lower()) if w]
    runs = [b" ".join(found[i : i + 3]) for i in range(len(found) - 2)] if len(found) > 2 else [b" ".join(found)] if found else []
    codes = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))


def least(names: list[int], ids: list[int]) -> dict[int, int]:
    """The smallest id that each name reaches over steps of two bits or fewer."""
    best = dict(zip(names, ids))
    while True:
        new = {a: min(best[b] for b in best if (a ^ b).bit_count() <= 2) for a in best}
        if new == best:
            return best
        best = new


def test_fingerprints_do_not_depend_on_pieces():
    for text in (None, "", " ", "a", "a b", " a\tb\nc ", words(3, 500), "É b C é"):
        assert {fingerprints.fingerprint(text and text.encode(), piece=p) for p in (1, 7, 1 << 20)} == {plain_print(text)}


def test_fingerprint_groups(docs, rows):
    found = fingerprints.fingerprint_groups(docs).collect()
    codes = {row[1]: plain_print(row[1]) for row in rows}
    lowest = {}
    for row in rows:
        if row[0] is not None:
            lowest[codes[row[1]]] = min(row[0], lowest.get(codes[row[1]], row[0]))
    names = sorted(set(codes.values()))
    component = least(names, [lowest.get(n, math.inf) for n in names])
    expected = Counter((r[0], f"{codes[r[1]]:016x}", None if component[codes[r[1]]] == math.inf else component[codes[r[1]]]) for r in rows)
    assert Counter(tuple(r) for r in found) == expected
    assert fingerprints.fingerprint_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [1, 8, 1000])
def test_close_fingerprints_join_all_groups(spark, crowd):
    """Whether a chain start is crowded or not, the same fingerprints come together."""
    rng = random.Random(crowd)
    codes = {0, 1 << 63, (1 << 64) - 1}
    for _ in range(12):
        centre = rng.getrandbits(64)
        codes |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(25)}
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    links = fingerprints.close_fingerprints(spark.createDataFrame([(c,) for c in signed], "print bigint"), crowd=crowd).collect()
    assert all(((a ^ b) & ((1 << 64) - 1)).bit_count() in (1, 2) for a, b in links)
    group = {c: c for c in codes}
    while True:
        before = dict(group)
        for a, b in links:
            a, b = a % (1 << 64), b % (1 << 64)
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    names = sorted(codes)
    assert group == least(names, names)


def plain_ranking(rows: list[tuple], text: str | None, top: int) -> list[tuple]:
    split = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    counts = [Counter(split(row[1])) for row in rows]
    n = [sum(c.values()) for c in counts]
    n_docs, total = sum(x > 0 for x in n), sum(n)
    weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(w in c for c in counts) + 1))) for w in split(text)}
    scores = []
    for row, own, size in zip(rows, counts, n):
        norm = 25 + 75 * size * n_docs // total
        score = sum(weight[w] * (10**9 * own[w] // (1000 * own[w] + 8 * norm)) for w in split(text) if w in own)
        if score > 0:
            scores.append((-score, row[0] is not None, row[0] or 0, row[0]))
    return [(rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores, key=lambda s: s[:3])[:top], 1)]


@pytest.mark.parametrize("block_bytes", [60, 1 << 22])
def test_search_ranks_like_brute_force(spark, docs, rows, block_bytes):
    queries = [(1, "One two", 0), (2, None, 0), (3, "", 0), (4, words(1, 30) + " É", 0), (4, "ax ax bz", 0), (None, "nowhere", 0), (6, words(9, 40), 0)]
    items = spark.createDataFrame(queries, "item_id bigint, text string, score int")
    found = Counter(tuple(r) for r in search.rank_documents(docs, items, 5, block_bytes).collect())
    assert found == Counter((item, *hit) for item, text, _ in queries for hit in plain_ranking(rows, text, 5))
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0


def test_search_skips_blocks_but_no_result(spark):
    """Documents in a few topics, so that many blocks stay closed."""
    rng = random.Random(5)
    rows = [(i, " ".join(f"t{i % 9}w{int(rng.paretovariate(1))}" for _ in range(rng.randint(5, 60)))) for i in range(3000)]
    items = [(k, " ".join(f"t{k}w{rng.randint(1, 30)}" for _ in range(8)) + " t1w1") for k in range(9)]
    found = search.rank_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert Counter(tuple(r) for r in found) == Counter((k, *hit) for k, text in items for hit in plain_ranking(rows, text, 10))
