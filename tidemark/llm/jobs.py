"""Corpus jobs over a data folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (decontaminate, fill_middle, fingerprints, licenses, ngram_join, packing, quality, repeats, secrets,
                          token_files, url_filter, vector_dedup, whitening)
from tidemark.session import run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_rules(name: str, folder: str | None = None) -> str:
    """The JSON text of tokenizer file ``name``; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens, with a checksum per piece."""
    packed = packing.pack_documents(_table(spark, data_dir, "documents"),
                                    tokenizer_rules("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to ORC files and read them back as places in one stream."""
    path = f"{run_dir(spark, 'token-files')}/ids"
    token_files.write_token_files(_table(spark, data_dir, "documents"), path,
                                  tokenizer_rules("word_bpe_49k.json"))
    return token_files.with_checksum(token_files.read_token_files(spark, path))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles or more."""
    return ngram_join.similar_groups(_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents, or single lines of them, consist of."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"), licenses.known_digests(spark))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of known forms, all spans, and a digest of the known ones."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents")).select("doc_id", "secrets")
    known = F.filter("secrets", lambda x: x["kind"] != "entropy")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.joined(known), 256).alias("base_sha256"),
                        secrets.joined(F.col("secrets")).alias("spans"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which web pages to allow or block, by rules and by their hosts' links."""
    return url_filter.judge_pages(_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a passage of a benchmark item."""
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality labels to learn from: (doc_id, label)."""
    return _table(spark, data_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))


#: Least score of a document that counts as good.
GOOD = 0.3


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model fitted to four fifths of the labels."""
    rated = quality.rate_documents(_table(spark, data_dir, "documents"), quality_labels(spark, data_dir))
    return rated.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings with the same label, as links and groups."""
    return vector_dedup.near_vectors(_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings of 200 or more that occur again."""
    cut = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return cut.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen strongest principal components of every embedding, scaled to unit variance."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))


def middle_last_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the text rebuilt from it."""
    cut = fill_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    back = fill_middle.restored(F.col("output"), F.col("form"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(back, 256).alias("restored_sha256"))


def fingerprint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how like it is to that of an edited copy and of the next document."""
    docs = _table(spark, data_dir, "documents")
    return fingerprints.edit_resistance(docs, fingerprints.level_counts(docs))
