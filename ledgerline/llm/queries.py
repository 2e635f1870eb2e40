"""The text operators applied to the ``documents`` of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    bpe,
    clustering,
    divergence,
    fingerprints,
    language,
    neardup,
    packing,
    quality,
    rules,
    scoring,
    secrets,
    substring,
    tokens,
)

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
TOKEN_LIMIT = 512
VECTOR_COMPONENTS = 64


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row by its id; fold 0 is held out from learning."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document, by models learned from nine tenths of them."""
    scored = scoring.score_documents(documents(spark, data_dir), fold("doc_id", 10) != 0)
    return scored.withColumn("held_out", fold("doc_id", 10) == 0)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's word-level BPE ids and of the text decoded from them."""
    encoded = bpe.encode_documents(documents(spark, data_dir), vocabulary("word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document without the 50-word windows that an earlier one has."""
    removed = substring.remove_repeated(documents(spark, data_dir))
    return removed.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, ranked by what four fifths of the labels prefer."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    ranking = quality.learn(docs, labels.where(fold("doc_id", 5) != 0), "quality")
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                         quality.score(F.col("text"), ranking).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of every document; short or repetitive ones fail whatever the table says."""
    measured = rules.apply_rules(documents(spark, data_dir))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE token counts of every document."""
    return tokens.count_tokens(documents(spark, data_dir), vocabulary("byte_bpe_50k.json"), TOKEN_LIMIT)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with 80% of their four-word runs in common."""
    return neardup.group_near_duplicates(documents(spark, data_dir), shingle_words=4, percent=80)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from four fifths of them."""
    docs = documents(spark, data_dir)
    profiles = language.learn_profiles(docs.where(fold("doc_id", 5) != 0))
    return language.identify(docs, profiles).withColumn("held_out", fold("doc_id", 5) == 0)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 1024 tokens."""
    pieces = packing.tokenize_pieces(documents(spark, data_dir), vocabulary("byte_bpe_50k.json"),
                                     END_OF_TEXT, SEQUENCE_TOKENS)
    digests = pieces.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                            F.crc32("ids").alias("ids_crc32"))
    packed = packing.pack(digests, SEQUENCE_TOKENS)
    return packed.withColumn("offset", F.col("offset").cast("long"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy, compared with each other and the next one's."""
    compared = fingerprints.compare_edited(documents(spark, data_dir))
    return compared.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                           "edited_fingerprint", "near_edited", "near_next")


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding after three rounds, with a digest of its centroid."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clustering.cluster_vectors(vectors, VECTOR_COMPONENTS).withColumn("centroid_sha256", digest).drop("centroid")


def found_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of those found by their patterns."""
    found = secrets.find_secrets(documents(spark, data_dir))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        parts = F.transform(spans, lambda span: F.concat_ws(
            ":", span["kind"], span["start"].cast("string"), span["end"].cast("string")))
        return F.array_join(parts, ",")

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds(*secrets.PATTERNS)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of each language's sources lies apart, and which terms stand out."""
    return divergence.audit_sources(documents(spark, data_dir))
