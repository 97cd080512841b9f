"""From raw documents to token ids: filter, join copies, decontaminate, redact and encode.

Each stage takes the documents that the one before it kept and is stored before
the next one reads it, so a lost executor or a failed stage repeats no more
than that stage.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.llm import decontaminate, jaccard, pieces, quality, secrets
from keyedlog.session import work_location

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Documents are copies of each other from this percentage of common shingles of so many words.
SHINGLE, PERCENT = 5, 80


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no rule of the standard policy."""
    return quality.ledger(docs, *COLUMNS).where(quality.passes(quality.STANDARD)).select(*COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group of similar ones.

    Of rows that repeat both id and text one stays; a null id counts as the smallest.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text"))
    groups = jaccard.link(docs.select(row.alias("row"), "text"), key="row", shingle=SHINGLE, percent=PERCENT)
    rows = groups.groupBy("row").agg(F.count(F.lit(1)).alias("n"), F.min("component_id").alias("first"))
    surplus = rows.where("n > 1 OR row <> first").select("row", (F.col("row") == F.col("first")).alias("stays"))
    docs = docs.select(row.alias("row"), *COLUMNS)
    known = docs.join(surplus, docs["row"].eqNullSafe(surplus["row"]), "left").drop("row")
    repeated = known.where("stays").select(*COLUMNS).dropDuplicates(["doc_id", "text"])
    return known.where("stays IS NULL").select(*COLUMNS).union(repeated)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.clean(docs, benchmark).select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    clean = docs.withColumn("text", secrets.redact(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the end of each piece in the text's bytes."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    encoded = pieces.encode_texts(docs.select("doc_id", "source", "lang", "text"), model)
    return encoded.select("doc_id", "source", "lang", F.size("pieces.ids").cast("long").alias("n_tokens"),
                          "pieces.ids", "pieces.ends")


STAGES = [
    ("quality rules", keep_quality),
    ("similar documents", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``, storing each result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_location(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
