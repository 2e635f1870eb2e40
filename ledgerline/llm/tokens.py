"""Token ids and counts of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from ledgerline.llm.text import by_bytes, ranges, starts_of

# Splits a text into the pieces that merges never cross.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A space opens a new piece only if a character other than white space follows.
LOOSE_SPACE = r" ([\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)"

# Characters of white space in a row that are encoded without splitting them first.
LONG_RUN = 10_000
# White space as the pattern above reads it. The library's regular expressions fail on very long runs of it.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_RUN)
# Characters encoded in one call. A longer text is cut before the next single space, where no token crosses.
CALL_CHARS = 1 << 20
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class Encoder:
    """Encodes many texts at once, each distinct word of a batch only once.

    Gives the ids that the vocabulary's own library gives with its defaults:
    special strings inside a text become their special ids.
    """

    def __init__(self, definition: str):
        content = json.loads(definition)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        vocabulary = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items()
                      if token not in self.special}
        self.encoding = tiktoken.Encoding("texts", pat_str=PIECES, mergeable_ranks=vocabulary,
                                          special_tokens=self.special)
        self.sizes = np.zeros(max([*vocabulary.values(), *self.special.values()]) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        escaped = ["".join(f"\\x{{{ord(c):x}}}" for c in text) for text in self.special]
        self.irregular = "|".join([LOOSE_SPACE, *escaped])
        self.specials = re.compile(f"({'|'.join(map(re.escape, self.special)) or '(?!)'})")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and how many each has. Null is an empty text."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, self.irregular).to_numpy(zero_copy_only=False).copy()
        for k in np.flatnonzero(pc.greater(pc.binary_length(texts), LONG_RUN)):
            whole[k] |= LONG_SPACE.search(texts[k].as_py()) is not None
        regular = pc.if_else(pa.array(whole), "", texts)
        ids, counts = self._encode_words(regular)
        if not whole.any():
            return ids, counts
        each = np.split(ids, np.cumsum(counts)[:-1])
        for k in np.flatnonzero(whole):
            each[k] = self._encode_whole(texts[k].as_py())
        return np.concatenate(each), np.array([len(x) for x in each], np.int64)

    def _encode_whole(self, text: str) -> np.ndarray:
        """Encode one text of any kind and length in calls of bounded length."""
        found = [np.empty(0, np.uint32)]
        for part in self.specials.split(text):
            if part in self.special:
                found.append(np.array([self.special[part]], np.uint32))
                continue
            start = 0
            for run in LONG_SPACE.finditer(part):
                # The last character of white space belongs to what follows it.
                end = run.end() - (run.end() < len(part))
                found += self._encode_pieces(part[start:run.start()])
                found.append(np.array(self.encoding._encode_single_piece(part[run.start():end]), np.uint32))
                start = end
            found += self._encode_pieces(part[start:])
        return np.concatenate(found)

    def _encode_pieces(self, text: str) -> Iterator[np.ndarray]:
        start = 0
        while start < len(text):
            space = SINGLE_SPACE.search(text, start + CALL_CHARS)
            end = space.start() if space else len(text)
            yield self.encoding.encode_to_numpy(text[start:end], disallowed_special=())
            start = end

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cut at spaces: the first word of a text has none before it, all others do."""
        lists = pc.split_pattern(texts, " ")
        words_each = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = lists.flatten().dictionary_encode()
        word = coded.indices.to_numpy().astype(np.int64)
        first = starts_of(words_each)
        distinct = coded.dictionary
        joined = pc.binary_join_element_wise("", distinct, " ")
        later = np.zeros(len(distinct), bool)
        later[np.delete(word, first)] = True
        table, sizes = self._encode_joined(joined.filter(pa.array(later)))
        begins = np.zeros(len(distinct), np.int64)
        lengths = np.zeros(len(distinct), np.int64)
        begins[later], lengths[later] = starts_of(sizes), sizes
        openers = [self.encoding.encode_ordinary(x) for x in distinct.take(pa.array(word[first])).to_pylist()]
        opener_sizes = np.array([len(x) for x in openers], np.int64)
        begin, length = begins[word], lengths[word]
        begin[first], length[first] = len(table) + starts_of(opener_sizes), opener_sizes
        table = np.concatenate([table, np.array([i for x in openers for i in x], np.uint32)])
        counts = np.add.reduceat(length, first) if len(first) else words_each
        return table[ranges(begin, length)], counts

    def _encode_joined(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pieces as one text. No token crosses their bounds, so byte lengths part them."""
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(pieces)], pieces), "")[0].as_py()
        ids = self.encoding.encode_to_numpy(text, disallowed_special=())
        ends = np.cumsum(pc.binary_length(pieces).to_numpy(zero_copy_only=False), dtype=np.int64)
        stops = np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1
        return ids, np.diff(stops, prepend=0)


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The encoder of a vocabulary, built once per Python worker."""
    return Encoder(definition)


def read_definition(path: str) -> str:
    """The content of a vocabulary file, a few MB, which tasks receive instead of its path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, vocabulary: str, limit: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Count the tokens of every whole text.

    Returns one row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens``
    and ``over_limit`` (more than ``limit`` tokens). Python workers return
    lengths only, and encode batches cut by bytes; texts are cut between words,
    where no token crosses. A null or empty text has 0 bytes and 0 tokens.
    Repeated rows stay repeated and other columns are left out.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(definition.value)
        for batch in by_bytes(batches):
            _, counts = known.encode(batch.column("text"))
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), size, pa.array(counts), pa.array(counts > limit)],
                ["id", "n_bytes", "n_tokens", "over_limit"])

    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        count, f"id {id_type}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("id", id_col)
