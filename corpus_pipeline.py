"""From raw documents to packed training sequences, one filter or step after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, jobs, ngram_join, packing, quality, secrets
from tidemark.llm.storage import stored


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier fitted to the labels doesn't reject."""
    stats = stored(quality.document_statistics(docs), "document-statistics")
    return quality.keep_good(docs, quality.fit_quality(stats, jobs.quality_labels(spark, data_dir)), jobs.GOOD)


def numbered(docs: DataFrame) -> DataFrame:
    """The rows with a stored unique number, ``_row``: ids may repeat or be missing."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, or any if none has an id."""
    rows = numbered(docs)
    groups = ngram_join.similar_groups(rows, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id")
    members = stored(groups.join(rows.select("_row", "doc_id"), "_row"), "group-members")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"), F.count("*").alias("n")).where("n > 1")
    extra = stored(members.join(first, "component_id").where(F.col("_row") != F.col("first._row")).select("_row"), "extra-documents")
    return rows.join(extra, "_row", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    rows = numbered(docs)
    leaks = decontaminate.find_leaks(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_col="_row")
    return rows.join(stored(leaks.select(F.col("doc_id").alias("_row")).distinct(), "leaks"), "_row", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    text = secrets.redact(F.col("text"), F.col("_secrets"))
    return (secrets.find_secrets(docs, out_col="_secrets").withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in sequences of 2048."""
    return packing.pack_documents(docs, jobs.tokenizer_rules("byte_bpe_50k.json"))


STAGES = [("quality", good_quality), ("near duplicates", one_of_each_group), ("benchmark passages", without_benchmarks),
          ("secrets", without_secrets), ("packing", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each one's rows are stored before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
