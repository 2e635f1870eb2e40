import random

import numpy as np
import pytest

from ledgerline.llm import fingerprints, neardup, substring

WORDS = [f"w{k}" for k in range(400)]


def invented_texts(seed=3):
    """Made-up texts: unrelated ones, copies, copies with changed words and shared passages."""
    pick = random.Random(seed)
    passage = pick.choices(WORDS, k=70)
    texts = []
    for k in range(150):
        words = pick.choices(WORDS, k=pick.choice([0, 1, 3, 30, 60, 200]))
        if k % 3 == 0:
            words = words[:20] + passage + words[20:]
        if texts and k % 4 == 0:
            words = texts[pick.randrange(len(texts))].split()
            for _ in range(k % 5):
                if words:
                    words[pick.randrange(len(words))] = "changed"
        texts.append(pick.choice([" ", "\n", "  "]).join(words))
    return texts


def docs_of(spark, texts):
    rows = [(k, text, "x") for k, text in enumerate(texts)] + [(1000, None, "x"), (None, texts[0], "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, copy string").repartition(5)


@pytest.mark.parametrize("group_words", [150, 300_000])
def test_repeated_windows_equal_brute_force(spark, monkeypatch, group_words):
    monkeypatch.setattr(substring, "GROUP_WORDS", group_words)
    # The last ones repeat one or two words.
    texts = [*invented_texts(), "a " * 70_000, "b a " * 200, "a " * 9000 + "b a " * 60]
    first, want = {}, {}
    for k, text in enumerate(texts):
        words, removed = text.split(), set()
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at:at + 50]), k) < k:
                removed.update(range(at, at + 50))
        want[k] = len(words), len(removed), " ".join(w for at, w in enumerate(words) if at not in removed)
    want |= {1000: (0, 0, ""), None: (len(texts[0].split()), 0, " ".join(texts[0].split()))}
    docs = docs_of(spark, texts)
    assert {r["doc_id"]: tuple(r)[1:] for r in substring.remove_repeated(docs).collect()} == want
    rewritten = substring.rewrite_repeated(docs)
    assert rewritten.schema == docs.schema
    for row in rewritten.collect():
        assert row["text"] == (want[row["doc_id"]][2] if want[row["doc_id"]][1] else dict(
            enumerate(texts)).get(row["doc_id"], texts[0] if row["doc_id"] is None else None))


def invented_pages(seed=5):
    """Made-up pages of one template, 72% alike, half of them with a second version that is 80% to 90% alike."""
    pick = random.Random(seed)
    template, pages = pick.choices(WORDS, k=160), []
    for k in range(800):
        own = [f"p{k}x{at}" for at in range(30)]
        pages.append(" ".join(template + own))
        if k % 2 == 0:
            same = pick.randrange(10, 13)
            pages.append(" ".join(template + own[:same] + [f"q{k}x{at}" for at in range(30 - same)]))
    pick.shuffle(pages)
    return pages


@pytest.mark.parametrize("texts", [invented_texts(), invented_pages()], ids=["mixed", "one template"])
def test_groups_equal_brute_force(spark, texts):
    sets = [{tuple(w[k:k + 4]) for k in range(max(len(w) - 3, 1))} if w else set() for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a, left in enumerate(sets):
        for b in range(a):
            common = len(left & sets[b])
            if common and 100 * common >= 80 * (len(left) + len(sets[b]) - common):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = neardup.group_near_duplicates(docs_of(spark, texts), 4, 80).collect()
    by_id = {r["doc_id"]: r for r in got}
    assert len(got) == len(texts) + 2
    assert [by_id[k]["component_id"] for k in range(len(texts))] == group
    assert [by_id[k]["n_shingles"] for k in range(len(texts))] == list(map(len, sets))
    assert by_id[None]["kept"] and by_id[1000]["kept"]


def test_repetitive_texts_give_short_strings():
    runs = substring.super_kmers(np.full(1_000_000, 7, np.uint64), np.array([1_000_000]), 50)
    assert runs["size"].max() == substring.STRING_WINDOWS + 49
    assert (runs["size"] - 49).sum() == 1_000_000 - 49


def test_empty_tables_give_empty_results(spark):
    empty = docs_of(spark, ["a"]).limit(0)
    assert neardup.group_near_duplicates(empty).count() == 0
    assert substring.remove_repeated(empty).count() == 0
    assert fingerprints.compare_edited(empty).count() == 0


def test_fingerprints_follow_the_next_text_and_estimate_likeness(spark):
    texts = invented_texts()
    ordered = [(None, texts[0]), *enumerate(texts), (1000, "")]
    got = {r["doc_id"]: r for r in fingerprints.compare_edited(docs_of(spark, texts)).collect()}
    assert len(got) == len(ordered)
    errors = []
    for k, (doc_id, text) in enumerate(ordered):
        after, cut = ordered[(k + 1) % len(ordered)][1], len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert got[doc_id]["edited"] == edited
        sets = [{tuple((["", "", "", "", *x.split()])[at:at + 5]) for at in range(len(x.split()))} for x in (text, edited)]
        if sets[0]:
            errors.append(got[doc_id]["near_edited"] - len(sets[0] & sets[1]) / len(sets[0] | sets[1]))
    assert got[None]["fingerprint"] == got[0]["fingerprint"]
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.08


def test_pruning_drops_unlike_pairs_and_keeps_similar_ones(spark):
    shared = [f"s{k}" for k in range(400)]
    texts = [" ".join(shared[:400 - cut] + [f"t{cut}x{k}" for k in range(cut)]) for cut in (0, 10, 30, 160, 300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    pairs = spark.createDataFrame([(0, k) for k in range(1, 5)], "a long, b long")
    left = neardup.prune(pairs, neardup.sketch(docs, 5), 0.8).collect()
    assert {r["b"] for r in left} == {1, 2}
