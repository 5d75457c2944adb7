"""The corpus operators as jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmodel.llm import collocations, contamination, divergence, language_model, licenses, minhash, mixing, pieces, quality, repeated_phrases, token_shards, vectors
from tabmodel.llm.words import word_array
from tabmodel.sources.tables import read_table


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_shard_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Token shards of all documents, read back by key: place, length and checksum of each."""
    return token_shards.token_checksums(read_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), end_id=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes of each document."""
    return mixing.mix_shares(read_table(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids with merge-dropout."""
    return pieces.encode_pieces(read_table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements of every document, and whether the rules keep it."""
    ledger = quality.quality_ledger(read_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality.rejected("base").alias("base_failed"), (~quality.rejected("v1")).alias("kept"), "failed",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that recur in the corpus are removed."""
    cleaned = repeated_phrases.remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    left = F.array_join(word_array(F.col("doc.text")), " ")
    return cleaned.select("doc.doc_id", "n_words", "n_removed", F.sha2(left, 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings that are nearly parallel."""
    return vectors.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document under the language model and under word counts."""
    return language_model.score_documents(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many words those cover."""
    found = contamination.contaminated_documents(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    n_hit = contamination.covered_words(F.col("spans"))
    return found.select(
        "doc.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of each source is from that of the others, and by which terms."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))
