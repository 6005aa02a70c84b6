"""Corpus operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vaultline.llm import archive, decontaminate, packing, personal_data, quality_model, quality_rules, repeats, similar, token_store, toxicity
from vaultline.llm.encode import PartEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string, _row int, score int"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, null and empty texts, a missing and a repeated id, and columns named like results."""
    base = words(1, 120)
    texts = [base, base, base.replace(base.split()[60], "changed", 1), words(2, 90), None, "", "  \n", "one two", "One  two\n", words(3, 6000), "é" * 300, "ab " * 400]
    found = [(i, t, "en", "web", "x", i, i) for i, t in enumerate(texts)]
    return [*found, (None, words(4, 70), None, None, None, None, None), (3, words(5, 60), "en", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_parts_encode_like_the_tokenizer():
    encoder, rng = PartEncoder(TOKENIZER), random.Random(7)
    pieces = [" ", "  ", "\n", "a", "bc", "é", "12", ".", "'s", "\xa0", "日本", "\r\n", "😀", "<|endoftext|>"]
    for _ in range(2000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 10)))
        assert encoder.encode(text) == encoder.whole(text)


def test_token_files_round_trip(spark, docs, rows, scratch):
    path = f"{scratch}/tokens"
    token_store.write_token_files(docs, path, TOKENIZER, segment_tokens=500)
    found = sorted(token_store.read_documents(spark, path).collect(), key=lambda r: r["start"])
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = Counter((r[0], tuple(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0])) for r in rows)
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in found) == expected
    ids = [r["doc_id"] for r in found]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    stream = np.frombuffer(b"".join(bytes(r["ids"]) for r in found), "<u4")
    places = list(range(0, len(stream), 37))
    picked = token_store.read_tokens(spark, path, spark.createDataFrame([(p,) for p in places], "position bigint")).collect()
    assert sorted((r["position"], r["id"]) for r in picked) == [(p, int(stream[p])) for p in places]


def test_packing_places_every_piece_once(docs):
    placed = packing.pack(packing.token_pieces(docs, TOKENIZER, 64), 64).toPandas().sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id")["length"].cumsum()
    assert (ends - placed["length"] == placed["offset"]).all() and ends.max() <= 64
    assert all(length == 64 or piece == 0 for length, piece in zip(placed["length"], placed["piece"]))
    assert placed["sequence_id"].nunique() <= 1.05 * placed["length"].sum() / 64 + 1


def test_similar_groups_match_all_pairs(docs, rows):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))
    assert Counter(map(tuple, similar.similar_groups(docs).collect())) == expected


def test_variants_of_one_text_link_only_if_similar(spark):
    """Variants share most of their words, but some are as close as 75% and others are not."""
    rng = random.Random(8)
    base, texts = words(70, 64).split(), []
    for i in range(150):
        own = list(base)
        for at in rng.sample(range(64), rng.randint(1, 4)):
            own[at] = rng.choice([f"own{i}", "shared"])
        texts.append(" ".join(own))
    shingles = [{tuple(t.split()[k : k + 5]) for k in range(60)} for t in texts]
    group = list(range(150))
    for i in range(150):
        for j in range(i):
            if 100 * len(shingles[i] & shingles[j]) >= 75 * len(shingles[i] | shingles[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = similar.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))
    assert 2 < len(set(group)) < 150


def test_pairs_across_groups_come_from_few_blocks(spark):
    """Variants of one text share most blocks; a possible pair must not come back from each of them."""
    base, rng = words(8, 300).split(), random.Random(9)
    texts = [" ".join(w if rng.random() > 0.03 else f"{w}x" for w in base) for _ in range(40)]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    signed = similar._signatures(docs)
    sets = signed.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bits").alias("bits"))
    members = similar._meetings(docs, 4, 75).where("key is not null").select("key", "a")
    groups = spark.createDataFrame([], "node bigint, component bigint")
    pairs = similar._across(members, groups, docs, sets, 64, 75)
    assert 0 < pairs.distinct().count() <= pairs.count() <= 2 * pairs.distinct().count()


def test_small_similar_sets_meet_even_if_all_fall_into_one_block():
    """Codes this small share their block in every size band."""
    for size in range(1, 13):
        for more in range(size, size * 4 // 3 + 1):
            a, b = (np.arange(1, n + 1, dtype=np.uint64) for n in (size, more))
            assert np.intersect1d(similar.block_keys(a, 75), similar.block_keys(b, 75)).size


@pytest.mark.parametrize("together", [2000, 1])
def test_repeats_match_all_windows(docs, rows, together):
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    expected = Counter()
    for (doc_id, *_), text in zip(rows, texts):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        runs = int((np.diff(np.concatenate(([0], gone.astype(int)))) > 0).sum())
        expected[doc_id, len(text), int(gone.sum()), runs, bytes(b for b, g in zip(text, gone) if not g)] += 1
    found = repeats.remove_repeats(docs, together=together).collect()
    assert Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found) == expected


def test_quality_rules_keep_rows_and_columns(docs):
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert {0, 1, 2, 3, 9, None} <= ids and not ids & {4, 5, 6, 7, 8, 10, 11}


def test_junk_does_not_set_its_own_limit(spark):
    debris = lambda seed: words(seed, 80).replace(" ", " <|> ")  # made-up remains of markup
    texts = [(i, words(i, 80), "en", "good") for i in range(60)] + [(100, debris(100), "en", "small"), (101, words(101, 80), None, None)]
    texts += [(200 + i, debris(i) if i % 2 else words(i, 80), "de", "mixed") for i in range(40)]
    table = lambda found: spark.createDataFrame(found, "doc_id bigint, text string, lang string, source string")
    kept = {r["doc_id"] for r in quality_rules.keep_good(table(texts)).collect()}
    assert kept == {*range(60), 101, *range(200, 240, 2)}
    assert [r["doc_id"] for r in quality_rules.keep_good(table(texts[59:62])).collect()] == [59, 101]


def test_redaction(spark, scratch):
    made_up = "mail jo.x@mail.example.com or +1 (202) 555-0123, card 4111 1111 1111 1111, host 10.0.0.1 and 999.1.1.1"
    spark.createDataFrame([(1, made_up, 7), (2, None, 8), (3, "", 9)], "doc_id bigint, text string, _spans int").write.parquet(f"{scratch}/d")
    redacted = personal_data.redact(spark.read.parquet(f"{scratch}/d")).collect()
    assert {r["doc_id"]: r["_spans"] for r in redacted} == {1: 7, 2: 8, 3: 9}
    out = {r["doc_id"]: r["text"] for r in redacted}
    assert out == {1: "mail [EMAIL] or [PHONE], card [CARD], host [IP] and 999.1.1.1", 2: None, 3: ""}


def test_local_numbers_and_credentials_are_found(spark):
    """All numbers, names and keys here are made up for the test."""
    rng = random.Random(5)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(24))
    kinds = {
        "phone": lambda: f"call +1 ({number(3)}) 555-{number(4)} now",
        "local": lambda: f"call ({number(3)}) 555-{number(4)} now",
        "order": lambda: f"order {number(8)} of",
        "book": lambda: f"see 978-{number(1)}-{number(4)}-{number(4)}-{number(1)} in",
        "named": lambda: f'token = "{key()}" here',
        "plain": lambda: f"then {key()} there",
        "words": lambda: f"the 2nd-{words(int(number(4)), 1)}-generation-model of",
    }
    often = {"phone": 300, "local": 60, "order": 300, "book": 200, "named": 200, "plain": 30, "words": 200}
    texts = [(f"{kind}{i}", f"{words(i, 9)} {kinds[kind]()} {words(i + 1, 9)}") for kind, n in often.items() for i in range(n)]
    found = personal_data.find_personal_data(spark.createDataFrame(texts, "id string, text string"), "id").where("size(exact) + size(added) > 0").collect()
    caught = Counter(r["row"].rstrip("0123456789") for r in found)
    assert all(caught[kind] >= 0.9 * often[kind] for kind in ("phone", "local", "named", "plain")), caught
    assert all(caught[kind] <= 0.02 * often[kind] for kind in ("order", "book", "words")), caught


def test_archive_round_trip(spark, scratch):
    pages = [(1, "http://a.example/", "<p>é"), (2, None, "<p>é"), (3, "u\r\nX: y", None), (None, "v", "")]
    archive.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{scratch}/w")
    found = {r["page_id"]: (r["record_type"], r["refers_to"]) for r in archive.read_headers(spark, f"{scratch}/w").collect()}
    assert found == {1: ("revisit", 2), 2: ("response", None), 3: ("response", None), None: ("revisit", 3)}
    whole = {r["page_id"]: bytes(r["record"]) for r in archive.rebuild_records(spark, f"{scratch}/w").collect()}
    assert whole[2].endswith("\r\n\r\n<p>é\r\n\r\n".encode()) and b"\nX:" not in whole[3]


def test_benchmark_items_are_found(spark, scratch):
    item = words(50, 40).split()
    reworded = [w if i % 8 else "other" for i, w in enumerate(item)]
    texts = [(i, words(100 + i, 300)) for i in range(30)] + [(90, f"{words(200, 77)} {' '.join(item)} {words(201, 50)}"), (91, f"{words(202, 31)} {' '.join(reworded)}"), (92, None)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None), (10, words(60, 30))], "item_id bigint, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_items(docs, bench).collect()} == {(90, 7), (91, 7)}
    assert decontaminate.find_items(docs, bench.limit(0)).count() == 0


def test_half_reworded_items_are_found(spark):
    items = [words(300 + i, 16).split() for i in range(60)]  # made up, like the documents around them
    rng = random.Random(5)
    others = lambda n: [rng.choice(rng.choice(items)) for _ in range(n)]
    half = lambda item: [w if i >= 12 or i % 3 == 0 else "other" for i, w in enumerate(item)]
    texts = [(i, " ".join(others(40 + i % 16) + half(item) + others(40))) for i, item in enumerate(items)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_items(docs, bench).collect()}
    assert {(i, i) for i in range(60)} <= found


@pytest.mark.parametrize("score, label", [(quality_model.score_quality, "quality"), (toxicity.score_toxicity, "toxic")])
def test_scores_on_held_out_labels(spark, data_dir, docs, score, label):
    root = os.path.join(data_dir, "sf0.01")
    texts, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    found = score(texts, labels, ~held).join(labels.where(held), "doc_id").toPandas()
    assert ((found["score"] >= 0.5) == found[label]).mean() >= 0.93
    empty = score(docs, labels.limit(0), F.lit(True)).toPandas()
    assert len(empty) == docs.count() and empty["score"].between(0, 1).all()


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert similar.similar_groups(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert packing.pack(packing.token_pieces(none, TOKENIZER)).count() == 0
    assert quality_rules.keep_good(none).count() == 0
    assert personal_data.redact(none).count() == 0


@pytest.mark.parametrize("use", [lambda docs: personal_data.find_personal_data(docs, "id"), personal_data.redact], ids=["find", "redact"])
def test_every_proposal_takes_part_in_learning(spark, monkeypatch, use):
    """Numbers made up for the test: each text has a phone number and an order number."""
    n, seen, taught = 12_000, [], personal_data._taught

    def counted(train, features):
        seen.append(train.count())
        return taught(train, features)

    monkeypatch.setattr(personal_data, "_taught", counted)
    text = F.format_string("call +1 202 55%05d today, order 7%07d is late", "id", "id")
    assert use(spark.range(n).select("id", text.alias("text"))).count() == n
    # Both numbers of each text are proposals, and all of them teach the trees.
    assert seen == [2 * n]
