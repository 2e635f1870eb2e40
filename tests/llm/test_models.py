import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import language, quality, rules, scoring

ENGLISH = "the house that we built on the hill has a wide view over the river and the town below it".split()
GERMAN = "das haus das wir auf dem berg gebaut haben hat einen weiten blick über den fluss und die stadt".split()


def sentences(words, count, seed):
    pick = random.Random(seed)
    return [" ".join(pick.choices(words, k=60)) for _ in range(count)]


def plain_probability(texts, context, byte):
    """Prediction by partial matching of one byte, from followers counted in dictionaries."""
    ruled_out, chance = set(), 1.0
    for size in range(len(context), -1, -1):
        suffix = context[len(context) - size:]
        after = collections.Counter(
            text[k + size] for text in texts for k in range(scoring.ORDER - size, len(text) - size) if text[k:k + size] == suffix)
        left = {b: n for b, n in after.items() if b not in ruled_out}
        total = sum(left.values())
        if byte in left:
            return chance * (2 * left[byte] - 1) / (2 * total)
        if left:
            chance *= len(left) / (2 * total)
        ruled_out |= set(after)
    return chance / (256 - len(ruled_out))


@pytest.mark.parametrize("frequent", [0, 30, 10**6])
def test_scores_equal_a_plain_trie(spark, monkeypatch, frequent):
    monkeypatch.setattr(scoring, "FREQUENT_WINDOWS", frequent)
    texts = ["abracadabra abra", "Cab abra", "", "the cab", "über abra the", None, "zebra\tabrak", "abracadabra abra"]
    learned = [b"\n" * 5 + " ".join((t or "").lower().split()).encode() + b"\n" for t in texts]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in scoring.score_documents(docs, docs["doc_id"] < 5).collect()}
    for k, text in enumerate(learned):
        expected = sum(np.log10(plain_probability(learned[:5], text[n - 5:n], text[n])) for n in range(5, len(text)))
        assert got[k] == pytest.approx(expected)


def test_word_scores_equal_direct_counts(spark, monkeypatch):
    monkeypatch.setattr(scoring, "FREQUENT_WORDS", 3)
    texts = [*sentences(ENGLISH, 8, 1), "The unseen", None, ""]
    docs = spark.createDataFrame([(k, text, 1.0) for k, text in enumerate(texts)], "doc_id long, text string, score double")
    tokens = [[*(text or "").lower().split(), None] for text in texts]
    counts = collections.Counter(token for each in tokens[:8] for token in each)
    total = sum(counts.values())
    got = {r["doc_id"]: r for r in scoring.score_documents(docs, docs["doc_id"] < 8).collect()}
    for k, each in enumerate(tokens):
        base = sum(np.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in each)
        assert got[k]["base_score"] == pytest.approx(base)
        assert (got[k]["n_tokens"], got[k]["n_known"], got[k]["train_tokens"]) == (
            len(each), sum(t in counts for t in each), total)
        assert got[k]["score"] < 0
    nothing = scoring.score_documents(docs.where("doc_id = 10"), F.lit(False)).first()
    assert nothing["score"] == pytest.approx(-np.log10(256))
    assert scoring.score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_ngram_counts_equal_slices_of_words(monkeypatch):
    text = " ".join(["über", "a", "den", "𝒳den", "a"] * 9)
    padded = f" {text} "
    expected = collections.Counter(
        padded[k:k + n] for n in (1, 2, 3) for k in range(len(padded) - n + 1) if n < 3 or padded[k + 1] != " ")
    for letters in (1 << 20, 7):
        monkeypatch.setattr(language, "PIECE_LETTERS", letters)
        grams, times = language.count_grams(text)
        assert list(times) == [expected[gram] for gram in sorted(expected)]
        assert (np.diff(grams) > 0).all()
    assert len(language.count_grams(" ")[0]) == 0


def test_languages_of_unseen_texts(spark):
    rows = [(k, text, lang) for lang, words in (("de", GERMAN), ("en", ENGLISH)) for k, text in enumerate(sentences(words, 20, 4))]
    docs = spark.createDataFrame(rows + [(99, None, None), (98, "12 !", None)], "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs.where("doc_id < 10"))
    got = language.identify(docs, profiles).join(docs.withColumnRenamed("text", "t"), "doc_id").where("10 <= doc_id").collect()
    assert {r["lang_pred"] for r in got if r["doc_id"] > 90} == {"und"}
    assert language.identify(docs.where("lang = 'de'"), profiles).where("lang_pred != 'de'").count() == 0
    kept = language.keep_identified(docs, profiles)
    assert kept.schema == docs.schema and kept.count() == 40
    assert language.identify(docs, profiles.head(0)).where("lang_pred = 'und'").count() == docs.count()


def test_quality_learns_from_words_alone(spark):
    """Texts of one form, half of them about other things."""
    good, bad = [f"{a}{b}" for a in "abcde" for b in "xyz"], [f"{a}{b}" for a in "fghij" for b in "xyz"]
    rows = [(k, text) for k, text in enumerate(sentences(good, 60, 1) + sentences(bad, 60, 2))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 60)) for k in range(120) if k % 3], "doc_id long, quality int")
    ranking = quality.learn(docs, labels, "quality", reject_share=0.5)
    scored = docs.select("doc_id", quality.score(docs["text"], ranking).alias("score")).collect()
    unseen = [(r["score"] >= quality.THRESHOLD) == (r["doc_id"] < 60) for r in scored if r["doc_id"] % 3 == 0]
    assert np.mean(unseen) > 0.9


def test_quality_ranks_unseen_texts(spark):
    good = sentences(ENGLISH, 60, 5)
    rows = [(k, text if k % 2 else text.upper().replace(" ", "!! ")) for k, text in enumerate(good)] + [(99, None), (98, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(30)] + [(None, 1), (5, None)], "doc_id long, quality int")
    ranking = quality.learn(docs, labels, "quality")
    for row in docs.select("doc_id", quality.score(docs["text"], ranking).alias("score")).collect():
        assert 0 <= row["score"] <= 1
        if 30 <= row["doc_id"] < 90:
            assert (row["score"] >= quality.THRESHOLD) == bool(row["doc_id"] % 2)
    assert set(quality.learn(docs, labels.limit(0), "quality").weights.values()) == {0.0}


def test_quality_learns_from_every_labelled_text(spark, monkeypatch):
    """Labelled texts fill many blocks; the only two worse ones are paired in each, and count once."""
    monkeypatch.setattr(quality, "BLOCK_TEXTS", 10)
    texts = [(k, text if k > 1 else text + " !!") for k, text in enumerate(sentences(ENGLISH, 60, 7))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    described = docs.select(F.col("doc_id").alias("id"), (F.col("doc_id") > 1).cast("int").alias("label"),
                            quality.word_shares("text").alias("words"), F.col("doc_id").cast("double").alias("place"))
    blocks = [quality.unpack(row) for row in quality.deal_blocks(described, ["place"], {0: 2, 1: 58}).collect()]
    assert len(blocks) > 1 and all((label == 0).sum() == 2 for _, label, _ in blocks)
    assert sorted(place for values, _, own in blocks for place in values[own, 0]) == list(range(60))
    labels = docs.select("doc_id", (F.col("doc_id") > 1).cast("int").alias("quality"))
    ranking = quality.learn(docs, labels, "quality")
    scored = docs.select("doc_id", quality.score(docs["text"], ranking).alias("score")).collect()
    assert {r["doc_id"] for r in scored if r["score"] < quality.THRESHOLD} == {0, 1}


def test_rule_measures_equal_plain_counts(spark):
    pick = random.Random(6)
    texts = ["".join(pick.choice(["a", "b", "é", "c|", "#"]) + pick.choice([" ", " ", "\n", "\t", "\x0b"]) for _ in range(n))
             for n in range(0, 60, 3)] + ["", None, " \n \n", "a b c a b c", "😀 😀\n😀 😀"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in rules.apply_rules(docs).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {at + k for at, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert tuple(row)[1:4] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))
