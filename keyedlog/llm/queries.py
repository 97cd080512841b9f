"""Jobs that apply the text operators to whole tables under ``<location>``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.llm import chat, decontaminate, jaccard, language, pieces, pii, quality, secrets, topk, warc
from keyedlog.llm.text import span_list
from keyedlog.session import work_location


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def _count(spans: str, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Secrets per document: counts of the known formats and all spans, linked weak parts included."""
    found = _table(spark, location, "documents").select(
        "doc_id", secrets.find_secrets(F.col("text")).alias("found"))
    strong = F.filter("found", lambda s: s["kind"].isin(*secrets.STRONG))
    return found.select(
        "doc_id", *[_count("found", kind).alias(f"n_{kind}") for kind in secrets.STRONG],
        F.sha2(span_list(strong), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"))


def quality_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Measures and failed rules per document, and what the base and standard policies decide."""
    rows = quality.ledger(_table(spark, location, "documents"), "doc_id")
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(quality.BASE)).alias("base_failed"),
        quality.passes(quality.STANDARD).alias("kept"), "failed")


def find_personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Personal data per document: counts of the known formats and all spans, disclosing terms included."""
    found = pii.find_personal_data(_table(spark, location, "documents"))
    return found.select(
        "doc_id", *[_count("formats", kind).alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(span_list(F.col("formats")), 256).alias("base_sha256"),
        F.concat_ws(",", F.when(F.size("formats") > 0, span_list(F.col("formats"))),
                    F.when(F.size("terms") > 0, span_list(F.col("terms")))).alias("spans"))


def chat_perspectives(spark: SparkSession, location: str) -> DataFrame:
    """Every conversation rendered once for each of its participants, with training masks."""
    return chat.rotate_perspectives(_table(spark, location, "conversations"))


def encode_pieces(spark: SparkSession, location: str, model: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, with an end id, and the text they decode to.

    ``model`` is a model file; by default it is the one in ``$TOKENIZER_DIR``.
    """
    path = Path(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _table(spark, location, "documents").select("doc_id", "text")
    p = F.col("pieces")
    return pieces.encode_texts(docs, path.read_bytes()).select(
        "doc_id", F.size(p["ids"]).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(p["ids"].cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(p["decoded"], 256).alias("decoded_sha256"),
        F.element_at(p["ends"], -1).cast("long").alias("n_bytes"))


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Each place where a document contains a benchmark item, edited ones included."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    found = decontaminate.find_items(docs, _table(spark, location, "benchmark"))
    return found.select("doc_id", F.explode("hits").alias("hit")).select(
        "doc_id", F.col("hit.item").alias("item_id"), "hit.start", "hit.end", "hit.edits")


def archive_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write all pages as compressed web archives, read these back and list every record."""
    folder = work_location(spark, "archives")
    warc.write_archives(_table(spark, location, "pages"), folder)
    return warc.read_archives(spark, folder, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "error")


def identify_language(spark: SparkSession, location: str) -> DataFrame:
    """The main language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, location, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    models = language.learn(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       language.identify(docs, models).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
        "found.languages", "found.shares")


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document with the size of its shingle set and the group of similar documents it is in."""
    return jaccard.link(_table(spark, location, "documents"))


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The 20 vectors with the highest scores for every twentieth vector, exactly."""
    found = topk.exact_top(_table(spark, location, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")
