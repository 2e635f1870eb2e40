"""Document fingerprints: one-permutation MinHash with optimal densification, packed to a few bits a bin."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import by_bytes, hash_runs, hash_words, ranges, scramble, starts_of, words

SHINGLE_WORDS = 5
BINS = 512
BITS = 4
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The low ``BITS`` bits of every bin's smallest shingle hash, one row of ``BINS`` numbers per text.

    Four blank words stand before each text, so a text of n words has n
    shingles of five words. A text without words has zeros in all bins.
    """
    found, counts = words(texts)
    lead = SHINGLE_WORDS - 1
    padded = np.zeros(len(found) + lead * len(counts), np.uint64)
    begins = starts_of(counts + lead)
    padded[ranges(begins + lead, counts)] = hash_words(found)
    shingles = hash_runs(padded, SHINGLE_WORDS)[ranges(begins, counts)]
    smallest = np.full(len(counts) * BINS, EMPTY)
    bin_of = (shingles >> np.uint64(40)) % np.uint64(BINS)
    np.minimum.at(smallest, np.repeat(np.arange(len(counts)), counts) * BINS + bin_of.astype(np.int64), shingles)
    smallest = smallest.reshape(-1, BINS)
    filled = smallest != EMPTY
    dense = smallest.copy()
    # An empty bin takes the value of a filled one, tried in an order that all texts share.
    row, column = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        tried = scramble((column * 65_536 + attempt).astype(np.uint64)) % np.uint64(BINS)
        source = tried.astype(np.int64)
        hit = filled[row, source]
        dense[row[hit], column[hit]] = smallest[row[hit], source[hit]]
        row, column = row[~hit], column[~hit]
    low = (dense & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    low[~filled.any(axis=1)] = 0
    return low


def pack_hex(low: np.ndarray) -> list[str]:
    """Fingerprints as text, one hexadecimal digit for each bin's four bits."""
    packed = (low[:, ::2] << BITS | low[:, 1::2]).astype(np.uint8)
    return [row.tobytes().hex() for row in packed]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common shingles, corrected for low bits that agree by chance."""
    chance = 2.0 ** -BITS
    return np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal texts into ranges of ids, each followed by the first text of the next range.

    The rows of a range (``part``) are sorted by id and text; the one marked
    ``borrowed`` comes last and closes the circle after the highest id. Rows
    with a null id come first. Only the bounds of the ranges reach the driver.
    """
    spark = docs.sparkSession
    source = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = source.select("id").approxQuantile("id", [k / n_parts for k in range(1, n_parts)], 0.1 / n_parts)
    edges = np.unique(np.array(bounds, float))

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ids.to_numpy(float, na_value=-np.inf), "right"))

    dealt = source.withColumn("part", part_of("id"))
    firsts = sorted(dealt.groupBy("part").agg(
        F.max(F.col("id").isNull()).alias("has_null"), F.min("id").alias("first")).collect())
    owners = [(firsts[k - 1]["part"], None if row["has_null"] else row["first"]) for k, row in enumerate(firsts)]
    table = spark.createDataFrame(owners, "owner int, first long")
    borrowed = (source.join(F.broadcast(table), F.col("id").eqNullSafe(F.col("first")))
                .select("id", "text", F.col("owner").alias("part"), F.lit(True).alias("borrowed")))
    return (dealt.withColumn("borrowed", F.lit(False)).unionByName(borrowed)
            .repartitionByRange(n_parts, "part").sortWithinPartitions("part", "borrowed", "id", "text"))


def compare_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text and an edited copy, and compare both and the next text.

    The edited copy has its last quarter of code points replaced by as many
    from the start of the next text by id; the last text is followed by the
    first. Returns one row per input row: the id, ``n_chars``, ``edited``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    Null texts count as empty, and two texts without words are alike. Repeated
    ids follow one another by text. Other columns are left out.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in by_bytes(batches):
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            held = batch.slice(len(batch) - 1)
            part, borrowed = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("part", "borrowed"))
            rows = np.flatnonzero(~borrowed[:-1] & (part[1:] == part[:-1]))
            if not len(rows):
                continue
            texts = batch.column("text").to_pylist()
            edited = []
            for k in rows:
                cut = len(texts[k]) // 4
                edited.append(texts[k][:len(texts[k]) - cut] + texts[k + 1][:cut])
            own, changed = fingerprints(batch.column("text")), fingerprints(pa.array(edited, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)), pa.array([len(texts[k]) for k in rows], pa.int64()),
                 pa.array(edited, pa.string()), pa.array(pack_hex(own[rows])), pa.array(pack_hex(changed)),
                 pa.array(likeness(own[rows], changed)), pa.array(likeness(own[rows], own[rows + 1]))],
                ["id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next(docs, id_col, text_col).mapInArrow(
        compare, "id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double").withColumnRenamed("id", id_col)
