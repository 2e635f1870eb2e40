"""Arrow helpers shared by the text operators: bounded batches, words and their hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text handled at once in a Python worker. A longer text makes up a batch of its own.
BATCH_BYTES = 4 << 20


def by_bytes(batches: Iterable[pa.RecordBatch], column: str = "text",
             limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each part take about ``limit`` bytes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, stop - start)
    # Workers live on for other tasks, so what Arrow no longer uses goes back to the system.
    pa.default_memory_pool().release_unused()


def words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and how many each text has.

    Words are runs of characters other than ASCII white space. ``lower``
    changes A-Z only. A null text has no words.
    """
    filled = pc.fill_null(texts, "")
    if lower:
        filled = pc.ascii_lower(filled)
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(filled))
    found = lists.flatten()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    # A text without words is split into one empty string.
    empty = pc.equal(pc.binary_length(found), 0)
    if pc.any(empty).as_py():
        first = np.cumsum(counts) - counts
        counts = counts - np.asarray(empty)[first].astype(np.int64)
        found = found.filter(pc.invert(empty))
    return found, counts


def hash_words(found: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, computed once per distinct word of the batch."""
    if not len(found):
        return np.empty(0, np.uint64)
    coded = found.dictionary_encode()
    table = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()),
                        np.uint64, len(coded.dictionary))
    return table[coded.indices.to_numpy()]


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the murmur3 finaliser)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive word hashes, in order."""
    count = max(len(hashes) - size + 1, 0)
    combined = np.zeros(count, np.uint64)
    for k in range(size if count else 0):
        combined = combined * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + count]
    return scramble(combined)


def starts_of(counts: np.ndarray) -> np.ndarray:
    """Where each group begins when groups of these sizes follow one another."""
    return np.cumsum(counts) - counts


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    counts = np.asarray(counts, np.int64)
    return np.repeat(np.asarray(starts, np.int64) - starts_of(counts), counts) + np.arange(counts.sum())
