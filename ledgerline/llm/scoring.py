"""Scoring texts with a language model: prediction by partial matching over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import by_bytes, ranges, starts_of, words
from ledgerline.session import materialize

# Bytes of context. A context and its next byte fit into one 64-bit number.
ORDER = 5
# Frequent windows (a byte after its context) whose probability every worker holds; all others are joined.
FREQUENT_WINDOWS = 4_000_000
# Contexts of so many bytes are counted on the driver: at most 2 ** 24 entries, however long the texts.
SHORT = 2
# Windows priced at once in a Python worker.
PRICE_BATCH = 1_000_000
# Frequent words whose counts every worker holds; all others are joined.
FREQUENT_WORDS = 200_000
SCORE_BATCH_BYTES = 2 << 20
END = "\n"
SMOOTHING = 0.1


def byte_keys(found: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text as bytes with their contexts: ``ORDER`` bytes before, then the byte itself.

    A text is its words with one space between them and an end mark. Returns
    the keys of all texts in order and how many each has.
    """
    offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
    texts = pc.binary_join_element_wise(END * ORDER, pc.binary_join(pa.ListArray.from_arrays(offsets, found), " "), END, "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8, sizes.sum()).astype(np.int64)
    keys = np.zeros(max(len(data) - ORDER, 0), np.int64)
    for k in range(ORDER + 1):
        keys = keys << 8 | data[k:len(data) - ORDER + k]
    return keys[ranges(starts_of(sizes), sizes - ORDER)], sizes - ORDER


class Trie:
    """Byte contexts of every length up to ``ORDER`` with the bytes that follow them and their counts.

    ``levels`` has, for every length, the sorted keys of contexts and next bytes, and
    their counts. A byte that never followed a context is predicted by the next shorter one,
    without the bytes already ruled out. With n of T following bytes and q
    distinct ones, a seen byte has (2n - 1) / 2T and all unseen ones q / 2T.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        self.levels = levels

    @cached_property
    def tables(self) -> list[tuple]:
        built, shorter = [], None
        for k, level in enumerate(self.levels):
            key, n = level
            contexts, member = np.unique(key >> 8, return_inverse=True)
            total, distinct = np.bincount(member, n), np.bincount(member)
            covered = np.zeros(len(contexts))  # what the context rules out in the next shorter one
            if shorter is not None and len(key):
                covered = np.bincount(member, shorter[1][shorter[0].get_indexer(key & (1 << 8 * k) - 1)])
            shorter = pd.Index(key), n
            built.append((*shorter, member, pd.Index(contexts), total, distinct, covered))
        return built

    def log10_probabilities(self, keys: np.ndarray) -> np.ndarray:
        """The log10 probability of each key's last byte after the bytes before it."""
        result = np.zeros(len(keys))
        left = np.arange(len(keys))
        out_total, out_distinct = np.zeros(len(keys)), np.zeros(len(keys))
        for k in range(ORDER, -1, -1):
            index, n, member, contexts, total, distinct, covered = self.tables[k]
            key = keys[left] & (1 << 8 * (k + 1)) - 1
            entry = index.get_indexer(key)
            seen = entry >= 0
            hit = entry[seen]
            result[left[seen]] += np.log10((2 * n[hit] - 1) / (2 * (total[member[hit]] - out_total[seen])))
            left, key, out_total, out_distinct = left[~seen], key[~seen], out_total[~seen], out_distinct[~seen]
            context = contexts.get_indexer(key >> 8)
            known = context >= 0
            at = context[known]
            total_left, distinct_left = total[at] - out_total[known], distinct[at] - out_distinct[known]
            # If all bytes of the context are ruled out already, it says nothing more.
            result[left[known]] += np.log10(np.where(distinct_left > 0, distinct_left / np.maximum(2 * total_left, 1), 1))
            out_total[known], out_distinct[known] = covered[at], distinct[at]
        result[left] -= np.log10(256 - out_distinct)
        return result


def shorten(keys: np.ndarray, n: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the keys' last ``size`` bytes."""
    shorter, member = np.unique(keys & (1 << 8 * size) - 1, return_inverse=True)
    return shorter, np.bincount(member, n, len(shorter)).astype(np.int64)


def count_windows(docs: DataFrame) -> DataFrame:
    """How often each byte follows its context in all texts (``times``) and in those to learn from (``n``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, limit=SCORE_BATCH_BYTES):
            keys, sizes = byte_keys(*words(batch.column("text"), lower=True))
            codes, key = pd.factorize(keys)
            learned = np.repeat(batch.column("learn").to_numpy(zero_copy_only=False), sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(np.bincount(codes[learned], minlength=len(key))),
                 pa.array(np.bincount(codes, minlength=len(key)))], ["key", "n", "times"])

    counted = docs.select("text", "learn").mapInArrow(count, "key long, n long, times long")
    return counted.groupBy("key").agg(F.sum("n").alias("n"), F.sum("times").alias("times"))


def price_windows(windows: DataFrame) -> DataFrame:
    """Add the log10 probability (``log``) of every window's last byte after the bytes before it.

    Longer contexts are looked up where all windows with the same last bytes of
    context meet, at most 2 ** 24 of them; the few short ones are in every task.
    """
    shortest = (1 << 8 * (SHORT + 1)) - 1
    short = (windows.where("n > 0").groupBy(F.col("key").bitwiseAND(F.lit(shortest)).alias("key"))
             .agg(F.sum("n").alias("n")).toArrow())
    shared = windows.sparkSession.sparkContext.broadcast((short["key"].to_numpy(), short["n"].to_numpy()))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = [shorten(*shared.value, size) for size in range(1, SHORT + 2)]

        def priced(rows: pa.Table) -> pa.RecordBatch:
            key, n = rows["key"].to_numpy(), rows["n"].to_numpy()
            longer = [shorten(key[n > 0], n[n > 0], size) for size in range(SHORT + 2, ORDER + 2)]
            logs = Trie(common + longer).log10_probabilities(key)
            return pa.RecordBatch.from_arrays([pa.array(key), rows["times"].combine_chunks(), pa.array(logs)], ["key", "times", "log"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= PRICE_BATCH:
                rows = pa.Table.from_batches(waiting)
                place = rows["place"].to_numpy()
                whole = int(np.searchsorted(place, place[-1]))  # the last context may go on in the next batch
                if whole:
                    yield priced(rows.slice(0, whole))
                waiting = rows.slice(whole).combine_chunks().to_batches()
        if waiting:
            yield priced(pa.Table.from_batches(waiting))

    place = F.shiftright("key", 8).bitwiseAND(F.lit(shortest)).alias("place")
    return (windows.select("key", "n", "times", place).repartition("place").sortWithinPartitions("place")
            .mapInArrow(price, "key long, times long, log double"))


def most_frequent(windows: DataFrame, most: int) -> pa.Table:
    """The windows that occur at least so often that at most ``most`` of them do."""
    step = F.floor(8 * F.log2("times")).cast("int")
    least, found = 0, 0
    for row in windows.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        found += row["count"]
        if found > most:
            least = row["step"] + 1
            break
    return windows.where(step >= least).select("key", "log").toArrow()


def count_words(docs: DataFrame) -> DataFrame:
    """How often each lower-case word occurs in all texts (``text``): ``word`` and ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            counted = words(batch.column("text"), lower=True)[0].value_counts()
            yield pa.RecordBatch.from_arrays([counted.field("values"), counted.field("counts")], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with a byte model and a word model learned from the rows where ``learn`` is true.

    Tokens are a text's words in lower case (A-Z) and one end. Returns one row
    per input row: the id, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score``, the log10 probability of the
    tokens by their smoothed frequency, and ``score``, that of the text by
    partial matching. A null or empty text is one end. Without training rows
    all bytes are equally likely. Repeated rows stay repeated and other columns
    are left out.

    Both models keep everything that they counted, as tables. Workers hold the most
    frequent part of them, and each text is joined to the rest.
    """
    spark = docs.sparkSession
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    windows = materialize(price_windows(materialize(count_windows(source))))
    frequent_windows = most_frequent(windows, FREQUENT_WINDOWS).sort_by("key")
    learned = source.where("learn")
    counts = materialize(count_words(learned))
    ends = learned.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    train_tokens, vocabulary = total + ends, distinct + (ends > 0)
    scale = train_tokens + SMOOTHING * (vocabulary + 1)
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    shared = spark.sparkContext.broadcast((frequent["word"].combine_chunks(), frequent["n"].to_numpy(),
                                           frequent_windows["key"].to_numpy(), frequent_windows["log"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times, window, window_log = shared.value
        logs = np.append(np.log10((times + SMOOTHING) / scale), 0.0)
        for batch in by_bytes(batches, limit=SCORE_BATCH_BYTES):
            found, each = words(batch.column("text"), lower=True)
            keys, sizes = byte_keys(found, each)
            codes, distinct_keys = pd.factorize(keys)
            at = np.minimum(np.searchsorted(window, distinct_keys), max(len(window) - 1, 0))
            held = window[at] == distinct_keys if len(window) else np.zeros(len(at), bool)
            value = np.where(held, window_log[at], 0.0) if len(window) else np.zeros(len(at))
            bits = np.add.reduceat(value[codes], starts_of(sizes))
            unheld = ~held[codes]
            place = pc.fill_null(pc.index_in(found, known), len(known)).to_numpy(zero_copy_only=False)
            rare = place == len(known)
            text = np.repeat(np.arange(len(each)), each)

            def lists(values: pa.Array, owners: np.ndarray, count: int = len(each)) -> pa.Array:
                ends = np.append(0, np.cumsum(np.bincount(owners, minlength=count)))
                return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)

            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(each + 1), pa.array(np.bincount(text[~rare], minlength=len(each))),
                 pa.array(np.bincount(text, logs[place], len(each)), pa.float64()), pa.array(bits),
                 lists(found.filter(pa.array(rare)), text[rare]),
                 lists(pa.array(keys[unheld]), np.repeat(np.arange(len(sizes)), sizes)[unheld])],
                ["id", "n_tokens", "n_frequent", "frequent_score", "frequent_log", "rare", "rare_keys"])

    id_type = source.schema["id"].dataType.simpleString()
    scored = materialize(source.select("id", "text").mapInArrow(
        score, f"id {id_type}, n_tokens long, n_frequent long, frequent_score double, frequent_log double, "
               "rare array<string>, rare_keys array<long>")
        .withColumn("row", F.monotonically_increasing_id()))
    occurrences = F.coalesce("n", F.lit(0))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.count("n").alias("n_rare"), F.sum(F.log10((occurrences + SMOOTHING) / scale)).alias("rare_score")))
    rest = (scored.select("row", F.explode("rare_keys").alias("key")).groupBy("row", "key").agg(F.count("*").alias("repeats"))
            .join(windows, "key").groupBy("row").agg(F.sum(F.col("repeats") * F.col("log")).alias("rare_log")))
    end_score = float(np.log10((ends + SMOOTHING) / scale))
    return scored.drop("rare", "rare_keys").join(rare, "row", "left").join(rest, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0)) + end_score).alias("base_score"),
        (F.col("frequent_log") + F.coalesce("rare_log", F.lit(0.0))).alias("score"))
