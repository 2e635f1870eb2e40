"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import by_bytes

UNDETERMINED = "und"
# N-grams of 1 to 3 letters, as many of the most frequent ones per profile and text.
LONGEST = 3
PROFILE_SIZE = 300
# Bits that hold a code point in the number of an n-gram.
CODE_BITS = 21
# Letters whose n-grams are counted at once, and text handled at once: each letter gives several n-grams.
PIECE_LETTERS = 1 << 17
GRAM_BATCH_BYTES = 2 << 20


def count_grams(letters: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, as numbers in ascending order, and how often each occurs.

    ``letters`` holds runs of letters with one space between them. An n-gram
    may begin or end with a space but has none inside. Its number packs its
    code points, so it is the same for every text. A long text is counted
    piece by piece, which bounds the memory.
    """
    padded = f" {letters.strip()} "
    if len(padded) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    counted = []
    for start in range(0, len(padded), PIECE_LETTERS):
        piece = padded[start:start + PIECE_LETTERS + LONGEST - 1]
        codes = np.frombuffer(piece.encode("utf-32-le"), np.uint32).astype(np.int64)
        found = []
        for length in range(1, LONGEST + 1):
            size = min(PIECE_LETTERS, len(codes) - length + 1)
            if size <= 0:
                continue
            places = [codes[k:k + size] for k in range(length)]
            grams = sum(place << CODE_BITS * (LONGEST - 1 - k) for k, place in enumerate(places))
            found.append(grams if length < 3 else grams[places[1] != ord(" ")])
        counted.append(np.unique(np.concatenate(found), return_counts=True))
    if len(counted) == 1:
        return counted[0]
    grams, place = np.unique(np.concatenate([grams for grams, _ in counted]), return_inverse=True)
    times = np.zeros(len(grams), np.int64)
    np.add.at(times, place, np.concatenate([times for _, times in counted]))
    return grams, times


def only_letters(texts: pa.Array) -> pa.Array:
    """Lower-case texts with one space for each run of other characters. Null is empty."""
    return pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\PL+", " ")


def learn_profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> pd.DataFrame:
    """The most frequent n-grams of each language: ``lang``, ``gram`` and ``rank`` from 0.

    Counts cover all rows with a language. At most ``PROFILE_SIZE`` n-grams of
    each language reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, limit=GRAM_BATCH_BYTES):
            langs = batch.column("lang").unique()
            texts = [" ".join(batch.column("text").filter(pc.equal(batch.column("lang"), lang)).to_pylist())
                     for lang in langs]
            for lang, letters in zip(langs, only_letters(pa.array(texts, pa.string())).to_pylist()):
                grams, times = count_grams(letters)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(grams)), pa.array(grams), pa.array(times)], ["lang", "gram", "n"])

    known = docs.select(docs[lang_col].cast("string").alias("lang"), docs[text_col].alias("text")).dropna()
    counted = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (counted.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < PROFILE_SIZE)
            .select("lang", "gram", "rank").toPandas())


class Profiles:
    """Compares texts with language profiles by out-of-place distance."""

    def __init__(self, table: pd.DataFrame):
        self.langs = sorted(table["lang"].unique())
        self.grams = np.unique(table["gram"].to_numpy(np.int64))
        # The last column stands for n-grams in no profile.
        self.ranks = np.full((len(self.langs), len(self.grams) + 1), PROFILE_SIZE)
        self.ranks[np.searchsorted(self.langs, table["lang"]), np.searchsorted(self.grams, table["gram"])] = table["rank"]

    def nearest(self, letters: str) -> tuple[str, float]:
        """The nearest language of one text and its closeness from 0 to 1."""
        grams, times = count_grams(letters)
        if not len(grams) or not self.langs:
            return UNDETERMINED, 0.0
        top = grams[np.argsort(-times, kind="stable")[:PROFILE_SIZE]]
        column = np.searchsorted(self.grams, top)
        column[self.grams[np.minimum(column, len(self.grams) - 1)] != top] = len(self.grams)
        distance = np.abs(self.ranks[:, column] - np.arange(len(top))).sum(axis=1)
        best = int(distance.argmin())
        return self.langs[best], 1 - distance[best] / (len(top) * PROFILE_SIZE)

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The nearest language of each text and its closeness."""
        found = [self.nearest(letters.as_py()) for letters in only_letters(texts)]
        return pa.array([lang for lang, _ in found], pa.string()), np.array([score for _, score in found], float)


def identify(docs: DataFrame, profiles: pd.DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: the id, ``lang_pred`` and ``score``, the
    closeness to that profile from 0 to 1. A null text or one without letters
    is ``und`` with score 0, as is every text if there are no profiles. Equal
    distances go to the first language by name. Other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Profiles(shared.value)
        for batch in by_bytes(batches, limit=GRAM_BATCH_BYTES):
            langs, scores = known.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), langs, pa.array(scores)], ["id", "lang_pred", "score"])

    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(predict, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, profiles: pd.DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a language; a missing ``lang`` is filled with it.

    Rows whose text is null or has no letter go. All columns stay as they are.
    """
    names = [f"column_{k}" for k in range(len(docs.columns))]
    text, lang = (docs.columns.index(name) for name in (text_col, lang_col))
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Profiles(shared.value)
        for batch in by_bytes(batches, names[text], GRAM_BATCH_BYTES):
            langs, _ = known.predict(batch.column(text))
            columns = batch.columns
            columns[lang] = pc.coalesce(columns[lang], langs)
            yield pa.RecordBatch.from_arrays(columns, names).filter(pc.not_equal(langs, UNDETERMINED))

    return docs.toDF(*names).mapInArrow(keep, docs.toDF(*names).schema).toDF(*docs.columns)
