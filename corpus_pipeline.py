"""From raw documents to training ids: filter, deduplicate, clean, mix, encode.

Each stage takes all that the stage before it kept.  Stages are written as
Parquet in the shared work folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmodel.llm import minhash, mixing, pieces, quality, repeated_phrases
from tabmodel.llm.queries import tokenizer
from tabmodel.session import scratch_dir, write_table
from tabmodel.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.accepted_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return minhash.without_near_duplicates(docs)


def unrepeated_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without the passages that recur in the corpus."""
    cleaned = repeated_phrases.remove_repeated_passages(docs).select("doc.*")
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select([F.col(f"`{c}`") for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the amounts that the sources' weights call for; repeated ones several times."""
    return mixing.mixed_documents(docs, repetition="mix_repetition")


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return pieces.encode_pieces(docs, tokenizer("piece_bpe_32k.model"), repetition="mix_repetition")


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", unrepeated_texts),
    ("source mix", mixed_sources),
    ("piece ids", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), scratch_dir(spark, name.replace(" ", "-")))
    return docs
