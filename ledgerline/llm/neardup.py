"""Near-duplicate documents: banded MinHash candidates, Bayesian pruning and exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import by_bytes, hash_runs, hash_words, ranges, scramble, starts_of, words
from ledgerline.session import materialize

# 32 bands of 5 hashes miss a pair with 80% in common once in 300,000 times.
BANDS = 32
BAND_HASHES = 5
HASHES = BANDS * BAND_HASHES
# Members that every other member of a bucket is compared with first.
CENTRES = 4
# Word runs are counted together by so many bits of their hash to put the rarest first.
RARITY_BITS = 20
# Lower ends of the classes of set sizes, each at most a tenth above the one before.
SIZES = [1]
while SIZES[-1] < 1 << 40:
    SIZES.append(max(SIZES[-1] + 1, SIZES[-1] * 11 // 10))
# Signatures are compared in steps of so many hashes. A pair is dropped once
# the chance that it is similar enough is below the miss probability.
STEP = 32
MISS = 1e-4
SKETCH_BATCH_BYTES = 1 << 20


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct runs of ``size`` words, in order, and how many each has.

    A text with fewer words has its whole sequence as one run; one without words has none.
    """
    found, counts = words(texts, lower=True)
    hashes = hash_words(found)
    begins, full = starts_of(counts), np.maximum(counts - size + 1, 0)
    runs = hash_runs(hashes, size)[ranges(begins, full)]
    text = np.repeat(np.arange(len(counts)), full)
    short = np.flatnonzero((counts > 0) & (full == 0))
    whole = [hash_runs(hashes[begins[k]:begins[k] + counts[k]], counts[k])[0] for k in short]
    runs = np.concatenate([runs, np.array(whole, np.uint64)])
    text = np.concatenate([text, short])
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.append(True, (runs[1:] != runs[:-1]) | (text[1:] != text[:-1]))[:len(runs)]
    return runs[new], np.bincount(text[new], minlength=len(counts))


def signatures(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """MinHash signatures of 16-bit values, one row per set that is not empty."""
    starts = starts_of(counts)[counts > 0]
    seeds = scramble(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
    rows = np.empty((len(starts), HASHES), np.uint16)
    for k in range(HASHES if len(starts) else 0):
        mixed = (runs ^ seeds[2 * k]) * (seeds[2 * k + 1] | np.uint64(1))
        rows[:, k] = scramble(np.minimum.reduceat(mixed, starts)) & np.uint64(0xFFFF)
    return rows


def least_matches(threshold: float) -> np.ndarray:
    """After each step, the fewest equal hashes with which a pair may still reach ``threshold``.

    Uses the posterior of the similarity under an even prior.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    least = []
    for seen in range(STEP, HASHES + 1, STEP):
        matched = np.arange(seen + 1)[:, None]
        log = matched * np.log(grid) + (seen - matched) * np.log1p(-grid)
        density = np.exp(log - log.max(axis=1, keepdims=True))
        chance = density[:, grid >= threshold].sum(axis=1) / density.sum(axis=1)
        least.append(int(np.argmax(chance >= MISS)))
    return np.array(least)


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per text of ``docs`` (``id, text``) the size and a 128-bit digest of its set, and its signature."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, limit=SKETCH_BATCH_BYTES):
            runs, counts = shingle_sets(batch.column("text"), shingle_words)
            filled = counts > 0
            starts = starts_of(counts)[filled]
            digests = np.zeros((2, len(counts)), np.int64)
            if len(starts):
                digests[0, filled] = np.add.reduceat(runs, starts).view(np.int64)
                digests[1, filled] = np.add.reduceat(scramble(runs), starts).view(np.int64)
            packed = np.full(len(counts), None, object)
            packed[filled] = [row.tobytes() for row in signatures(runs, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts), *map(pa.array, digests), pa.array(packed, pa.binary())],
                ["id", "n_shingles", "set_a", "set_b", "signature"])

    return docs.mapInArrow(compute, "id long, n_shingles long, set_a long, set_b long, signature binary")


def shared_buckets(sketches: DataFrame) -> DataFrame:
    """The members of every band's buckets, ``id, bucket``, where there is more than one.

    Each row has the ``centres`` of its bucket and whether it is ``wide``, with
    pairs that no centre is part of.
    """
    width = 2 * BAND_HASHES
    bands = F.array(*[F.xxhash64(F.lit(k), F.substring("signature", k * width + 1, width)) for k in range(BANDS)])
    members = sketches.select("id", F.explode(bands).alias("bucket"))
    centres = [F.min(F.struct(F.xxhash64(F.lit(k), "id") if k else F.lit(0), "id"))["id"] for k in range(CENTRES)]
    buckets = (members.groupBy("bucket").agg(F.count("*").alias("size"), F.array_distinct(F.array(*centres)).alias("centres"))
               .where("size > 1").select("bucket", "centres", (F.col("size") > F.size("centres") + 1).alias("wide")))
    return members.join(buckets, "bucket")


def candidates(shared: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of a bucket's members and its centres, in proportion to its size."""
    return (shared.select("id", F.explode("centres").alias("centre"))
            .where(F.col("id") != F.col("centre"))
            .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct())


def unsettled(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The members, ``id, component``, of wide buckets that hold more than one group."""
    wide = shared.where("wide").join(groups, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    mixed = wide.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return wide.join(mixed, "bucket").select("id", "component").distinct()


def count_runs(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """How many word runs of all texts have each value of the first bits of their hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in by_bytes(batches, limit=SKETCH_BATCH_BYTES):
            runs, _ = shingle_sets(batch.column("text"), shingle_words)
            table += np.bincount((runs >> np.uint64(64 - RARITY_BITS)).astype(np.int64), minlength=len(table))
        place = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(table[place])], ["place", "n"])

    counted = texts.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(1 << RARITY_BITS, np.int64)
    table[counted["place"].to_numpy()] = counted["n"].to_numpy()
    return table


def rarest_runs(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The rarest runs of each set, of which any two similar sets share at least one.

    All sets have their runs in one order. Up to the first run that two sets
    share, neither has any in common with the other, so that run comes early
    enough to leave room for the required overlap. How early depends on both
    sizes: a set is listed (``key``) for its own class of sizes (``own``) and
    for every class of smaller sets that may reach ``percent``. ``size`` is that
    of the set and ``rest`` the number of its runs from this one on.
    """
    frequency = texts.sparkSession.sparkContext.broadcast(count_runs(texts, shingle_words))
    sizes = np.array(SIZES)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, limit=SKETCH_BATCH_BYTES):
            runs, counts = shingle_sets(batch.column("text"), shingle_words)
            text = np.repeat(np.arange(len(counts)), counts)
            runs = runs[np.lexsort((runs, frequency.value[runs >> np.uint64(64 - RARITY_BITS)], text))]
            position = ranges(np.zeros_like(counts), counts)
            smallest = np.maximum(-(-percent * counts // 100), 1)
            own, last = (np.searchsorted(sizes, np.maximum(x, 1), "right") - 1 for x in (counts, smallest))
            for step in range(int((own - last).max(initial=0)) + 1):
                other = np.maximum(sizes[np.maximum(own - step, 0)], smallest)
                common = -(-percent * (counts + other) // (100 + percent))
                early = np.where(own - step >= last, counts - common + 1, 0)
                taken = position < early[text]
                row = text[taken]
                key = scramble(runs[taken] ^ scramble((own - step + 1)[row].astype(np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(row)), batch.column("component").take(pa.array(row)),
                     pa.array(key.view(np.int64)), pa.array(np.full(len(row), step == 0)),
                     pa.array(counts[row]), pa.array(counts[row] - position[taken])],
                    ["id", "component", "key", "own", "size", "rest"])

    return texts.select("id", "component", "text").mapInArrow(select, "id long, component long, key long, own boolean, size long, rest long")


def pairs_between_groups(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs ``a < b`` of different groups (``component``), among them all that reach ``percent``.

    Of each key's members, those outside its largest group are paired with the
    others, so a large group of near duplicates is never paired with itself.
    """
    listed = materialize(rarest_runs(texts, shingle_words, percent))
    largest = (listed.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key")
               .agg(F.count("*").alias("groups"), F.max_by("component", "n").alias("largest")).where("groups > 1"))
    mixed = materialize(listed.join(largest.select("key", "largest"), "key"))
    outside = mixed.where("component != largest").select(
        "key", F.col("id").alias("other"), F.col("component").alias("other_component"), F.col("own").alias("other_own"),
        F.col("size").alias("other_size"), F.col("rest").alias("other_rest"))
    # The first run that two sets share leaves room for all they have in common.
    room = (100 + percent) * F.least("rest", "other_rest") >= percent * (F.col("size") + F.col("other_size"))
    return (outside.join(mixed, "key").where("component != other_component and (own or other_own)").where(room)
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())


def prune(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Keep the pairs that may reach ``threshold``, with the share ``alike`` of equal hashes."""
    least = least_matches(threshold)

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        left, right = (np.frombuffer(b"".join(x), np.uint16).reshape(-1, HASHES) for x in (a, b))
        alive, matched = np.arange(len(a)), np.zeros(len(a), np.int64)
        for step, needed in enumerate(least):
            part = slice(step * STEP, (step + 1) * STEP)
            matched[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
            alive = alive[matched[alive] >= needed]
        result = np.full(len(a), np.nan)
        result[alive] = matched[alive] / HASHES
        return pd.Series(result)

    def side(name: str) -> DataFrame:
        return sketches.select(F.col("id").alias(name), F.col("signature").alias(f"signature_{name}"))

    compared = pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", compare("signature_a", "signature_b").alias("alike"))
    return compared.where("alike is not null")  # pandas hands NaN over as null


def confirm(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full sets have at least ``percent`` of their union in common."""
    @F.arrow_udf("boolean")
    def linked(a: pa.Array, b: pa.Array) -> pa.Array:
        result = []
        for start in range(0, len(a), 64):
            sets = [np.split(runs, np.cumsum(counts)[:-1]) for runs, counts in (
                shingle_sets(x.slice(start, 64), shingle_words) for x in (a, b))]
            for left, right in zip(*sets):
                common = len(np.intersect1d(left, right, assume_unique=True))
                result.append(100 * common >= percent * (len(left) + len(right) - common))
        return pa.array(result, pa.bool_())

    def side(name: str) -> DataFrame:
        return texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))

    joined = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    return joined.select("a", "b", linked("text_a", "text_b").alias("linked")).where("linked").select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id, as ``id, component``.

    In each round a node takes the smallest label among its neighbours, then
    that label's own label, so labels travel twice as far with every round.
    """
    both = materialize(links.select(F.col("a").alias("id"), F.col("b").alias("other"))
                       .union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy("id").agg(F.min("other").alias("near"))
                         .select("id", F.least("id", "near").alias("component")))
    while True:
        of_other = labels.select(F.col("id").alias("other"), F.col("component").alias("near"))
        nearest = both.join(of_other, "other").groupBy("id").agg(F.min("near").alias("near"))
        lower = labels.join(nearest, "id").select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("other"))
        moved = materialize(lower.join(of_other, "other").select(
            "id", "old", F.least("other", "near").alias("component")))
        labels = moved.select("id", "component")
        if moved.where(F.col("old") != F.col("component")).isEmpty():
            return labels


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others, by similar sets of word runs.

    Two documents are linked if their sets have at least ``percent`` of their
    union in common. Returns one row per input row: the id, ``n_shingles``,
    ``component_id``, the smallest id of the group, and ``kept``, true for that
    one. Null, empty and blank texts are linked with nothing. Rows with equal
    ids are one document; a null id is a group of its own, with a null
    ``component_id``, and kept. Other columns are left out.

    Equal sets are joined first and represented by one document. Only the pairs
    that survive the pruning of candidates are confirmed, first the likeliest
    partner of each document, then what still lies between groups. Buckets that
    then hold several groups are searched for all similar pairs between them.
    """
    source = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    sketches = materialize(sketch(source, shingle_words))
    identity = ["n_shingles", "set_a", "set_b"]
    filled = sketches.where("id is not null and n_shingles > 0")
    classes = filled.groupBy(*identity).agg(F.min("id").alias("class"))
    chosen = materialize(filled.join(classes.select(*identity, F.col("class").alias("id")), ["id", *identity])
                         .select("id", "signature").dropDuplicates(["id"]))
    shared = materialize(shared_buckets(chosen))
    pairs = materialize(prune(candidates(shared), chosen, percent / 100))
    involved = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).union(shared.where("wide").select("id")).distinct()
    texts = materialize(source.join(involved, "id").dropDuplicates(["id"]))
    likeliest = pairs.groupBy("b").agg(F.max(F.struct("alike", -F.col("a"))).alias("best")).select(
        (-F.col("best.col2")).alias("a"), "b")
    links = confirm(likeliest, texts, shingle_words, percent)
    groups = components(links)

    def group_of(name: str) -> DataFrame:
        return groups.select(F.col("id").alias(name), F.col("component").alias(f"group_{name}"))

    apart = (pairs.join(likeliest, ["a", "b"], "left_anti").join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
             .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")))
    bridges = confirm(apart, texts, shingle_words, percent)
    joined = components(bridges.union(groups.select("component", "id").where("component < id")))
    between = pairs_between_groups(texts.join(unsettled(shared, joined), "id"), shingle_words, percent)
    further = confirm(prune(between, chosen, percent / 100), texts, shingle_words, percent)
    joined = components(further.union(joined.select("component", "id").where("component < id")))
    labels = classes.join(joined.withColumnRenamed("id", "class"), "class", "left").select(
        *identity, F.coalesce("component", "class").alias("component_id"))
    return (sketches.join(labels, identity, "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component_id", "id").alias("component_id"),
                    F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept")))
