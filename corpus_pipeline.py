"""Turns raw documents into packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import language, neardup, packing, quality, substring
from ledgerline.llm.queries import END_OF_TEXT, SEQUENCE_TOKENS, documents, vocabulary
from ledgerline.session import limit_batches, new_run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier learned from ``labels`` scores below its threshold.

    This stage comes first and limits the rows per batch for all stages.
    """
    limit_batches(spark)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    ranking = quality.learn(docs, labels, "quality")
    return docs.where(quality.score(docs["text"], ranking) >= quality.THRESHOLD)


def keep_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language and fill in missing languages."""
    return language.keep_identified(docs, language.learn_profiles(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = neardup.group_near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut 50-word passages that an earlier document has, and count characters anew."""
    return substring.rewrite_repeated(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put each document's tokens (``ids``) into places in sequences of 1024 tokens."""
    pieces = packing.tokenize_pieces(docs, vocabulary("byte_bpe_50k.json"), END_OF_TEXT, SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", remove_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    folder = new_run_folder(spark, "corpus")
    docs = documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
