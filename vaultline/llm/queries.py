"""One job for each corpus operator over the tables ``documents``, ``labels``, ``pages`` and ``benchmark``.

Each takes ``(spark, root)``, applies its operator to the whole table and
returns a row for each document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import archive, decontaminate, fingerprints, manifest, packing, personal_data, quality_model, quality_rules, repeats, search, similar, token_store, toxicity
from vaultline.llm.store import stored
from vaultline.session import run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _remainder(divisor: int) -> Column:
    """crc32 of the document id as text, modulo ``divisor``: which rows teach and which are held out."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", predicted.alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality probability for every document; a third of the labels is held out."""
    scores = quality_model.score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"), _remainder(3) != 1)
    return _judged(scores, _remainder(3) == 1)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity probability for every document; a fifth of the labels is held out."""
    scores = toxicity.score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"), _remainder(5) != 0)
    return _judged(scores, _remainder(5) == 0)


def benchmark_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document and benchmark item that is found in it."""
    return decontaminate.find_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of exact and near copies that every document belongs to."""
    return similar.similar_groups(_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's ids lie in the token files, and their checksum, read back from the files."""
    path = run_dir(spark, "tokens")
    token_store.write_token_files(_table(spark, root, "documents"), path, _tokenizer())
    return token_store.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    pieces = packing.token_pieces(_table(spark, root, "documents"), _tokenizer())
    runs = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(runs)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    left = repeats.remove_repeats(_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    docs = _table(spark, root, "documents")
    measured = stored(docs.select("doc_id", "lang", "source", quality_rules.measure(F.col("text")).alias("m")), "measures")
    return quality_rules.judge(measured, "m", "kept").select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        quality_rules.base_failed(F.col("m")).alias("base_failed"), "kept",
    )


def page_records(spark: SparkSession, root: str) -> DataFrame:
    """The archive record of every page, read back from the archive."""
    path = run_dir(spark, "archive")
    archive.write_archive(_table(spark, root, "pages"), path)
    payloads = archive.read_payloads(spark, path).select(
        "payload_key", F.octet_length("payload").cast("bigint").alias("payload_bytes"), archive.base32(F.sha1("payload")).alias("payload_digest")
    )
    return archive.read_headers(spark, path).join(payloads, "payload_key").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = _table(spark, root, "documents").select(F.struct("doc_id", F.monotonically_increasing_id().alias("nth")).alias("row"), "text")
    found = personal_data.find_personal_data(docs, "row")
    count = lambda rank: F.size(F.filter("exact", lambda x: x["rank"] == rank)).cast("bigint")
    return found.select(
        "row.doc_id", *(count(rank).alias(f"n_{kind}") for rank, kind in enumerate(("email", "ip", "card", "phone"))),
        F.sha2(personal_data.span_text(F.col("exact")).cast("binary"), 256).alias("base_sha256"),
        personal_data.span_text(F.array_sort(F.concat("exact", "added"))).alias("spans"),
        (F.size("exact") + F.size("added")).cast("bigint").alias("n_spans"),
    )


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of close ones it belongs to."""
    return fingerprints.fingerprint_groups(_table(spark, root, "documents"))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the dataset manifest, checked after a change to one in seven of them."""
    changed = F.when(_remainder(7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    proofs = manifest.folded(manifest.manifest(_table(spark, root, "documents"), {"n_chars": changed}))
    digits = {name: F.lower(F.hex(name)) for name in ("leaf", "subroot", "root", "siblings", "folded_root")}
    return proofs.select(
        "doc_id", *(digits[name].alias(name) for name in ("leaf", "subroot", "root")), F.sha2(digits["siblings"].cast("binary"), 256).alias("proof_sha256"),
        digits["folded_root"].alias("folded_root"), (F.col("folded_root") == F.col("root")).alias("verified"),
    )
