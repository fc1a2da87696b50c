"""Corpus jobs over stored tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import (contamination, neardups, neighbours, packing, pages, passages, pieces, rules, secrets, suffixes,
                           tokens, whitening)
from cartwheel.session import work_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, scanned through a new ledger."""
    found = secrets.scan_secrets(table(spark, folder, "documents"), work_folder(spark, "secret-ledger"))
    return secrets.secret_report(found)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items these come from."""
    found = contamination.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 13-word passages that earlier documents hold."""
    kept = passages.remove_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return neardups.near_duplicates(table(spark, folder, "documents"), size=3, percent=85)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token counts of every document, and which exceed 1024 tokens."""
    return tokens.over_limit(tokens.count_tokens(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document, learnt outside the held-out third of the labels."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = neighbours.fit_neighbours(docs, table(spark, folder, "labels").filter(~held_out))
    return neighbours.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return pages.extract_articles(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as digests."""
    coded = pieces.encode_pieces(table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Documents judged by fixed rules and by cutoffs certified on labelled documents."""
    return rules.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 100-byte strings that occur earlier in the corpus."""
    kept = suffixes.remove_repeated_strings(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens, each a mixture of all sources."""
    tokens = packing.encode_words(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), end_id=1)
    return packing.pack(tokens, 2048).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        F.col("tokens").alias("doc_tokens"), "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 principal coordinates of every usable embedding, scaled to unit variance."""
    grid = whitening.on_grid(table(spark, folder, "embeddings"), "vec_id", "embedding")
    return whitening.whiten(grid, whitening.fit_whitening(grid, 16)).withColumn(
        "deviation", F.col("deviation").try_cast("long")).withColumnRenamed("id", "vec_id")
