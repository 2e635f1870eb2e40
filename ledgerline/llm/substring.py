"""Removal of word sequences that an earlier document already contains."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import by_bytes, hash_runs, hash_words, ranges, scramble, starts_of, words
from ledgerline.session import materialize

WINDOW = 50
# A window's minimiser is the smallest hash of this many consecutive words in it.
MINIMISER_WORDS = 5
# Windows of a string; longer runs of one minimiser are cut, so that repetitive texts give many strings.
STRING_WINDOWS = 4096
# Words of one minimiser's strings that meet in one group; more are dealt to several.
GROUP_WORDS = 300_000
# Words of a text after which its strings may go to another of those groups.
SALTED_WORDS = 1 << 16
# Bytes of strings whose windows are counted together in a task.
COUNTED_BYTES = 6 << 20
STRETCH = pa.schema([("id", pa.int64()), ("copy", pa.int64()), ("start", pa.int64()), ("stop", pa.int64()),
                     ("digest", pa.binary())])


def super_kmers(hashes: np.ndarray, counts: np.ndarray, window: int) -> pd.DataFrame:
    """Runs of up to ``STRING_WINDOWS`` consecutive windows with the same minimiser.

    ``hashes`` are the word hashes of several texts, ``counts`` the words of
    each. Returns ``row`` (the text), ``anchor`` (the minimiser), ``start``
    (the first word in the text) and ``size`` (words that the run spans).
    """
    least = hash_runs(hashes, MINIMISER_WORDS)
    span, step = window - MINIMISER_WORDS + 1, 1
    # Smallest of ever longer stretches, then of two that overlap to the full span.
    while 2 * step <= span and len(least) > step:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    rest = span - step
    if rest and len(least) > rest:
        least = np.minimum(least[:-rest], least[rest:])
    windows = np.maximum(counts - window + 1, 0)
    at = ranges(starts_of(counts), windows)
    if not len(at):
        return pd.DataFrame({"row": [], "anchor": [], "start": [], "size": []}).astype("int64")
    row, anchor = np.repeat(np.arange(len(counts)), windows), least[at].view(np.int64)
    begins = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])))
    cuts = -(-np.diff(np.append(begins, len(at))) // STRING_WINDOWS)
    begins = np.repeat(begins, cuts) + STRING_WINDOWS * ranges(np.zeros_like(cuts), cuts)
    return pd.DataFrame({"row": row[begins], "anchor": anchor[begins], "start": at[begins] - starts_of(counts)[row[begins]],
                         "size": np.diff(np.append(begins, len(at))) + window - 1})


def window_ranks(codes: np.ndarray, window: int) -> np.ndarray:
    """Number the windows of a word sequence so that equal numbers mean equal words.

    Sorting pairs of numbers for half the length gives those for the full length.
    """
    ranks, size = codes.astype(np.int64), 1
    while size < window:
        step = min(size, window - size)
        pairs = ranks[:-step] * (ranks.max() + 1) + ranks[step:]
        ranks, size = np.unique(pairs, return_inverse=True)[1], size + step
    return ranks


def merge_windows(windows: pd.DataFrame, window: int) -> pd.DataFrame:
    """Join windows (``id, copy, start``) that follow one another into stretches of words."""
    ordered = windows.sort_values(["id", "copy", "start"], ignore_index=True)
    step = ordered.diff().fillna(1)
    new = (step["start"] > 1) | (step["id"] != 0) | (step["copy"] != 0)
    stretches = ordered[new].reset_index(drop=True)
    last = new.shift(-1, fill_value=True)
    return stretches.assign(stop=ordered.loc[last, "start"].to_numpy() + window, digest=None)


def repeated_windows(strings: pd.DataFrame, window: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Compare all windows of some packed strings, whose groups are complete.

    Returns the stretches to remove (``id, copy, start, stop``), and for
    minimisers with several groups the windows that came first here with their
    ``digest``, as stretches of equal windows that follow one another.
    """
    found, counts = words(pa.array(strings["packed"], pa.string()))
    windows = counts - window + 1
    at = ranges(starts_of(counts), windows)
    # Windows across two strings are numbered as well, and not used.
    rank = window_ranks(found.dictionary_encode().indices.to_numpy(), window)[at]
    string = np.repeat(np.arange(len(strings)), windows)
    table = strings[["id", "copy", "start"]].iloc[string].reset_index(drop=True)
    table["start"] += at - starts_of(counts)[string]
    first = np.full(rank.max() + 1, np.iinfo(np.int64).max)
    ids = table["id"].to_numpy()
    np.minimum.at(first, rank, ids)
    later = ids > first[rank]
    open_ones = np.flatnonzero(~later & (strings["parts"].to_numpy() > 1)[string])
    new = np.ones(len(open_ones) + 1, bool)
    new[1:-1] = (np.diff(open_ones) > 1) | (np.diff(string[open_ones]) != 0) | (np.diff(rank[open_ones]) != 0)
    begins, ends = open_ones[new[:-1]], open_ones[new[1:]]
    listed = found.to_pylist() if len(open_ones) else []
    digests = [xxhash.xxh3_128_digest(" ".join(listed[at[k]:at[k] + window])) for k in begins]
    undecided = table.iloc[begins].assign(stop=table["start"].to_numpy()[ends] + window, digest=digests)
    return merge_windows(table[later], window), undecided


def _minimisers(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each text's distinct minimisers with the words of their runs."""
    for batch in by_bytes(batches):
        found, counts = words(batch.column("text"))
        runs = super_kmers(hash_words(found), counts, window).groupby(["row", "anchor"], as_index=False)["size"].sum()
        row = pa.array(runs["row"], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(runs["anchor"], pa.int64()), batch.column("id").take(row), batch.column("copy").take(row),
             pa.array(runs["size"], pa.int64())], ["anchor", "id", "copy", "words"])


def _packed_strings(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The texts' super-k-mers with a minimiser in ``shared``, as strings."""
    for batch in by_bytes(batches):
        found, counts = words(batch.column("text"))
        runs = super_kmers(hash_words(found), counts, window)
        shared = batch.column("shared")
        wanted = pd.DataFrame({
            "row": np.repeat(np.arange(len(batch)), pc.list_value_length(shared).to_numpy(zero_copy_only=False)),
            "anchor": shared.flatten().field("anchor").to_numpy(), "parts": shared.flatten().field("parts").to_numpy()})
        runs = runs.merge(wanted, on=["row", "anchor"])
        row = pa.array(runs["row"], pa.int64())
        ids = batch.column("id").take(row)
        size = runs["size"].to_numpy()
        taken = found.take(pa.array(ranges(starts_of(counts)[runs["row"]] + runs["start"].to_numpy(), size)))
        offsets = pa.array(np.append(0, np.cumsum(size)).astype(np.int32))
        packed = pc.binary_join(pa.ListArray.from_arrays(offsets, taken), " ")
        place = ids.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        place = scramble(place) + (runs["start"].to_numpy() // SALTED_WORDS).astype(np.uint64)
        salt = scramble(place) % runs["parts"].to_numpy().astype(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(runs["anchor"], pa.int64()), pa.array(salt.astype(np.int64)), pa.array(runs["parts"], pa.int64()),
             ids, batch.column("copy").take(row), pa.array(runs["start"], pa.int64()), packed],
            ["anchor", "salt", "parts", "id", "copy", "start", "packed"])


def _count_groups(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Count the windows of sorted strings, as many whole groups at a time as ``COUNTED_BYTES`` allow."""
    def counted(strings: pd.DataFrame) -> Iterator[pa.RecordBatch]:
        for result in repeated_windows(strings, window) if len(strings) else ():
            yield pa.RecordBatch.from_pandas(result, STRETCH, preserve_index=False)

    held = pd.DataFrame()
    for batch in by_bytes(batches, "packed", COUNTED_BYTES):
        held = pd.concat([held, batch.to_pandas()], ignore_index=True)
        last = held.iloc[-1]
        unfinished = (held["anchor"] == last["anchor"]) & (held["salt"] == last["salt"])
        yield from counted(held[~unfinished].reset_index(drop=True))
        held = held[unfinished].reset_index(drop=True)
    yield from counted(held)


def without_stretches(texts: pa.Array, stretches: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Drop the words of each text that lie in its stretches.

    Returns the kept words joined by single spaces, and each text's number of
    words and of removed ones.
    """
    found, counts = words(texts)
    begins = starts_of(counts)
    row = np.repeat(np.arange(len(texts)), pc.fill_null(pc.list_value_length(stretches), 0).to_numpy(zero_copy_only=False))
    flat = stretches.flatten()
    change = np.zeros(len(found) + 1, np.int64)
    np.add.at(change, begins[row] + flat.field("start").to_numpy(), 1)
    np.add.at(change, begins[row] + flat.field("stop").to_numpy(), -1)
    keep = np.cumsum(change)[:-1] == 0
    offsets = np.append(0, np.cumsum(keep))[np.append(begins, len(found))]
    kept = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), found.filter(pa.array(keep)))
    return pc.binary_join(kept, " "), counts, counts - np.diff(offsets)


def repeated_stretches(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Find the words of each document that lie in a window which also starts in one with a smaller id.

    Returns ``id``, ``copy`` (the hash of the text, which tells rows with one id
    apart) and ``stretches`` of word positions, for the documents that have any.
    Rows with equal ids are one document. Null ids and texts have no stretches.

    Only minimisers that two documents have are followed up: consecutive
    windows with such a minimiser travel as one string to its group. A frequent
    minimiser has several groups; windows that come first in one of them are
    compared once more across groups.
    """
    known = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")).dropna().withColumn(
        "copy", F.xxhash64("text"))
    minimisers = known.mapInArrow(lambda batches: _minimisers(batches, window),
                                  "anchor long, id long, copy long, words long")
    frequent = (minimisers.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last"),
                                                 F.sum("words").alias("words"))
                .where(F.col("first") < F.col("last"))
                .select("anchor", F.ceil(F.col("words") / GROUP_WORDS).alias("parts")))
    shared = (minimisers.join(frequent, "anchor").groupBy("id", "copy")
              .agg(F.collect_set(F.struct("anchor", "parts")).alias("shared")))
    strings = (known.join(shared, ["id", "copy"])
               .mapInArrow(lambda batches: _packed_strings(batches, window),
                           "anchor long, salt long, parts long, id long, copy long, start long, packed string"))
    counted = materialize(strings.repartition("anchor", "salt").sortWithinPartitions("anchor", "salt").mapInArrow(
        lambda batches: _count_groups(batches, window), "id long, copy long, start long, stop long, digest binary"))
    across = Window.partitionBy("digest")
    later = (counted.where(F.col("digest").isNotNull()).withColumn("first", F.min("id").over(across))
             .where(F.col("id") > F.col("first")))
    return (counted.where(F.col("digest").isNull()).select("id", "copy", "start", "stop")
            .unionByName(later.select("id", "copy", "start", "stop"))
            .groupBy("id", "copy").agg(F.collect_set(F.struct("start", "stop")).alias("stretches")))


def remove_repeated(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Remove each word that lies in a window which also starts in a document with a smaller id.

    Returns one row per input row: the id, ``n_words``, ``n_removed`` and
    ``kept``, the remaining words joined by single spaces. Windows are judged
    on the input. Rows with equal ids are one document, so they remove nothing
    from each other. Null or empty texts have no words; texts with a null id
    stay whole and remove nothing. Other columns are left out.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            kept, counts, removed = without_stretches(batch.column("text"), batch.column("stretches"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts), pa.array(removed), kept],
                                             ["id", "n_words", "n_removed", "kept"])

    source = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")).withColumn(
        "copy", F.xxhash64("text"))
    return (source.join(repeated_stretches(docs, window, id_col, text_col), ["id", "copy"], "left")
            .select("id", "text", "stretches")
            .mapInArrow(remove, "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col))


def rewrite_repeated(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The rows and columns of ``docs``, their texts without repeated windows.

    A text that loses no word keeps its white space; the others have single
    spaces. Otherwise as ``remove_repeated``.
    """
    names = [f"column_{k}" for k in range(len(docs.columns))]
    text = names[docs.columns.index(text_col)]
    schema = docs.toDF(*names).schema

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, text):
            kept, _, removed = without_stretches(batch.column(text), batch.column("stretches"))
            changed = pc.if_else(pa.array(removed > 0), kept, batch.column(text))
            yield pa.RecordBatch.from_arrays([changed if name == text else batch.column(name) for name in names], names)

    renamed = docs.toDF(*names).withColumns({
        "id": F.col(names[docs.columns.index(id_col)]).cast("long"), "copy": F.xxhash64(text)})
    return (renamed.join(repeated_stretches(docs, window, id_col, text_col), ["id", "copy"], "left")
            .select(*names, "stretches").mapInArrow(rewrite, schema).toDF(*docs.columns))
