"""A quality classifier learned from pairs of a better and a worse text.

A text is described by measures of its form and by its words, each hashed into one of a few hundred groups.
All labelled texts are learned from. They are dealt into blocks, and in a block every better text is paired
with every worse one. Tasks add up what the blocks say, so the driver gets sums of a fixed size.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.text import by_bytes, hash_words, words
from ledgerline.operators.arrival import number_rows
from ledgerline.session import materialize

# A score at the threshold; texts below it are rejected.
THRESHOLD = 0.3
# Labelled texts in a block, and how many of the rarer label each block has at least, if there are as many.
BLOCK_TEXTS = 1_000
BLOCK_RARER = 50
# Groups of words by their hash, and text whose words are hashed at once.
WORD_GROUPS = 256
WORD_BATCH_BYTES = 1 << 20
WORD_RESTRAINT = 10.0


def features(text: Column) -> dict[str, Column]:
    """Measures of a text's form as columns. A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    n_words = F.greatest(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / n_words

    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(line)) > 0)
    return {
        "log_words": F.log(n_words.cast("double")),
        "symbols": F.least(share(r"[#*$%&<>]"), F.lit(3.0)),
        "bars": F.least(share(r"\|"), F.lit(1.0)),
        "exclamations": F.least(share("!"), F.lit(2.0)),
        "any_symbols": (F.regexp_count(text, F.lit(r"[#*$%&<>|!]")) > 5).cast("double"),
        "capitals": share(r"(?<![^\x20\x09-\x0D])\p{Lu}{2,}"),
        "digits": F.least(share(r"[0-9]"), F.lit(3.0)),
        "repeated_words": share(r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]+) (?=\1(?![^\x20\x09-\x0D]))"),
        "repeated_lines": 1 - F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1)),
        "word_length": F.least(F.length(text) / n_words, F.lit(20.0)),
    }


def grouped_words(texts: pa.Array):
    """For some texts at a time: the group of every word in lower case, the text it is in, and the words of each text."""
    for batch in by_bytes([pa.RecordBatch.from_arrays([texts], ["text"])], limit=WORD_BATCH_BYTES):
        found, counts = words(batch.column("text"), lower=True)
        yield hash_words(found) % np.uint64(WORD_GROUPS), np.repeat(np.arange(len(counts)), counts), counts


@F.arrow_udf(T.BinaryType())
def word_shares(texts: pa.Array) -> pa.Array:
    """The share of each group among a text's words, as 16-bit floats."""
    rows = []
    for group, text, counts in grouped_words(texts):
        each = np.bincount(text * WORD_GROUPS + group.astype(np.int64), minlength=len(counts) * WORD_GROUPS)
        shares = (each.reshape(-1, WORD_GROUPS) / np.maximum(counts, 1)[:, None]).astype(np.float16)
        rows += [share.tobytes() for share in shares]
    return pa.array(rows, pa.binary())


class Ranking(NamedTuple):
    """Weights of the measures and of the word groups, and what is added so that the threshold scores ``THRESHOLD``."""

    weights: dict[str, float]
    word_weights: list[float]
    offset: float


def deal_blocks(texts: DataFrame, measures: list[str], counts: dict[int, int]) -> DataFrame:
    """Blocks of labelled texts: their ``features`` as a matrix, their ``label``, and ``own``, all as bytes.

    Texts of a label that few have are in several blocks, so that each block has pairs; ``own`` marks
    them in one of those only.
    """
    blocks = -(-sum(counts.values()) // BLOCK_TEXTS)
    rarer = min(counts, key=counts.get)
    copies = min(blocks, -(-BLOCK_RARER * blocks // counts[rarer]))
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("label") == rarer, copies - 1).otherwise(0))).alias("copy")
    dealt = texts.select("*", copy).withColumn("block", F.pmod(F.xxhash64("id") + F.col("copy"), F.lit(blocks)))

    def pack(block: pa.Table) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in ("id", *measures, "label")])
        shares = np.frombuffer(b"".join(block["words"].to_pylist()), np.float16).reshape(-1, WORD_GROUPS)
        features = np.column_stack([*[block[name].to_numpy() for name in measures], shares]).astype(np.float32)
        label, own = block["label"].to_numpy().astype(np.int8), block["copy"].to_numpy() == 0
        return pa.table({"features": [features.tobytes()], "label": [label.tobytes()], "own": [own.tobytes()]})

    return dealt.groupBy("block").applyInArrow(pack, "features binary, label binary, own binary")


def unpack(block: Row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features, the labels and the ``own`` marks of a block."""
    label = np.frombuffer(block["label"], np.int8)
    features = np.frombuffer(block["features"], np.float32).reshape(len(label), -1)
    return features.astype(np.float64), label, np.frombuffer(block["own"], bool)


def spread_sums(block: Row) -> np.ndarray:
    """Number, sum and sum of squares of each feature."""
    features, _, own = unpack(block)
    return np.stack([np.full(features.shape[1], own.sum()), features[own].sum(axis=0), (features[own] ** 2).sum(axis=0)])


def pair_sums(weights: np.ndarray) -> Callable[[Row], np.ndarray]:
    """Slope and curvature of the logistic loss over all pairs of a block, and below them the number of pairs."""

    def add_up(block: Row) -> np.ndarray:
        features, label, _ = unpack(block)
        good, bad = features[label == 1], features[label == 0]
        loses = 1 / (1 + np.exp(np.clip(np.subtract.outer(good @ weights, bad @ weights), -30, 30)))
        curve = loses * (1 - loses)
        slope = loses.sum(axis=1) @ good - loses.sum(axis=0) @ bad
        mixed = good.T @ (curve @ bad)
        curves = (good.T * curve.sum(axis=1)) @ good + (bad.T * curve.sum(axis=0)) @ bad - mixed - mixed.T
        return np.vstack([slope, curves, np.full(len(weights), loses.size)])

    return add_up


def fit_pairs(blocks: DataFrame, spread: np.ndarray, steps: int = 8, ridge: float = 1e-3) -> np.ndarray:
    """Bradley-Terry weights: logistic loss on feature differences, minimised by Newton steps.

    ``spread`` is the unit in which each feature is measured for the ridge.
    """
    weights = np.zeros(len(spread))
    for _ in range(steps):
        sums = blocks.rdd.map(pair_sums(weights / spread)).treeReduce(np.add)
        slope = sums[0] / spread / sums[-1, 0] - ridge * weights
        curve = sums[1:-1] / np.outer(spread, spread) / sums[-1, 0] + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights / spread


def score_quantile(blocks: DataFrame, weights: np.ndarray, share: float, count: int) -> float:
    """The score that this share of the labelled texts stays below, between two scores if need be."""

    def scores(block: Row) -> list[tuple[float]]:
        features, _, own = unpack(block)
        return [(value,) for value in (features[own] @ weights).tolist()]

    place = share * (count - 1) + 1
    near = number_rows(blocks.rdd.flatMap(scores).toDF("score double"), ["score"]).where(
        F.col("position").isin(int(np.floor(place)), int(np.ceil(place))))
    found = sorted(row["score"] for row in near.collect())
    return found[0] + (place % 1) * (found[-1] - found[0])


def learn(docs: DataFrame, labels: DataFrame, label_col: str, reject_share: float | None = None,
          id_col: str = "doc_id", text_col: str = "text") -> Ranking:
    """Learn to rank texts labelled 1 above texts labelled 0.

    All labelled texts are used; rows with a null id or another label are left
    out. The threshold is the quantile ``reject_share`` of their scores, by
    default the share of label 0. An id with both labels counts as one text of
    each. Without texts of both labels every text gets the same passing score.
    """
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label"))
    # A merge join, as labels may be too many for one machine to hold.
    known = known.where(F.col("id").isNotNull() & F.col("label").isin(0, 1)).distinct().hint("merge")
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(known, "id")
    measures = features(F.col("text"))
    counts = {row["label"]: row["count"] for row in texts.groupBy("label").count().collect()}
    if len(counts) < 2:
        return Ranking(dict.fromkeys(measures, 0.0), [0.0] * WORD_GROUPS, 0.0)
    described = texts.select("id", "label", word_shares("text").alias("words"),
                             *[column.alias(name) for name, column in measures.items()])
    blocks = materialize(deal_blocks(described, list(measures), counts))
    number, total, squares = blocks.rdd.map(spread_sums).treeReduce(np.add)
    spread = np.maximum(np.sqrt(np.maximum(squares / number - (total / number) ** 2, 0)), 1e-6)
    # Words are many and single ones say little: their weights are held back more than those of the measures.
    spread[len(measures):] = WORD_RESTRAINT * np.maximum(spread[len(measures):], spread[len(measures):].mean())
    weights = fit_pairs(blocks, spread)
    count = sum(counts.values())
    share = counts[0] / count if reject_share is None else reject_share
    threshold = score_quantile(blocks, weights, share, count)
    return Ranking(dict(zip(measures, weights.tolist())), weights[len(measures):].tolist(),
                   float(np.log(THRESHOLD / (1 - THRESHOLD)) - threshold))


def score(text: Column, ranking: Ranking) -> Column:
    """The quality score of a text from 0 to 1; ``THRESHOLD`` or more is good."""
    word_weights = np.array(ranking.word_weights)

    @F.arrow_udf("double")
    def word_score(texts: pa.Array) -> pa.Array:
        scores = [np.bincount(text, word_weights[group], len(counts)) / np.maximum(counts, 1)
                  for group, text, counts in grouped_words(texts)]
        return pa.array(np.concatenate([np.empty(0), *scores]), pa.float64())

    measures = features(text)
    total = word_score(text) + ranking.offset
    for name, weight in ranking.weights.items():
        total = total + measures[name] * weight
    return 1 / (1 + F.exp(-total))
