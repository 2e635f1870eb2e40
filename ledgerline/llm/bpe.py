"""BPE encoding by dynamic programming over prefixes, and decoding."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerline.llm.text import by_bytes, ranges, starts_of, words
from ledgerline.llm.tokens import byte_letters, read_definition

WORD_END = "</w>"
# Closes a word inside this module: one letter that no vocabulary entry contains.
END = "\n"
# Entries a worker remembers before it starts anew.
REMEMBERED = 1_000_000


class PrefixEncoder:
    """Encodes words with a BPE vocabulary whose tokens mark the end of a word.

    Every prefix of a word has exactly one last token in its BPE encoding: the
    token that ends there and is compatible with the last token of what stands
    before it. Two tokens are compatible if BPE leaves their joined text as
    these two. So the last tokens are found from left to right, and following
    them back from the end gives the word's ids.
    """

    def __init__(self, definition: str):
        content = json.loads(definition)
        self.vocabulary = {t.replace(WORD_END, END): i for t, i in content["model"]["vocab"].items()}
        self.ranks = {tuple(part.replace(WORD_END, END) for part in pair): rank
                      for rank, pair in enumerate(content["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.splits_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.normalizer = Tokenizer.from_str(definition).normalizer
        self.pieces = regex.compile(next(
            step["pattern"]["Regex"] for step in content["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split"))
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.matches = ahocorasick.Automaton()
        for token in self.vocabulary:
            if token not in self.special:
                self.matches.add_word(token, (token, len(token)))
        self.matches.make_automaton()
        self.compatible: dict[tuple[str, str], bool] = {}
        self.known: dict[str, list[int]] = {}

    def merge(self, text: str) -> list[str]:
        """The BPE encoding of a short text by applying the merges in order of rank."""
        parts = list(text)
        if parts[-1] == END:
            parts[-2:] = [parts[-2] + END]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether BPE keeps ``left`` and ``right`` apart and whole. An empty left side tests ``right`` alone."""
        if len(self.compatible) >= REMEMBERED:
            self.compatible.clear()
        apart = self.merge(left + right) == [part for part in (left, right) if part]
        self.compatible[left, right] = apart
        return apart

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of one piece: letters of one kind, which end as a word does."""
        text = "".join(map(self.letters.__getitem__, piece.encode())) + END
        last: list[str | None] = [""] + [None] * len(text)
        compatible = self.compatible
        for at, (token, size) in self.matches.iter(text):
            if last[at + 1] is None:
                before = last[at + 1 - size]
                if before is not None:
                    fits = compatible.get((before, token))
                    if fits or fits is None and self.fits(before, token):
                        last[at + 1] = token
        ids, at = [], len(text)
        while at:
            ids.append(self.vocabulary[last[at]])
            at -= len(last[at])
        return ids[::-1]

    def encode_word(self, word: str) -> list[int]:
        """The ids of a word between white space. Special strings inside it stand for themselves."""
        if "<|" in word and self.splits_special.search(word):
            parts = filter(None, self.splits_special.split(word))
            return [i for part in parts for i in ([self.special[part]] if part in self.special
                                                  else self.encode_word(part))]
        text = word.lower() if word.isascii() else self.normalizer.normalize_str(word)
        ids = []
        for piece in self.pieces.findall(text):
            if piece not in self.known:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[piece] = self.encode_piece(piece)
            ids += self.known[piece]
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and how many each has. Each distinct word is encoded once."""
        found, words_each = words(texts)
        coded = found.dictionary_encode()
        encoded = [self.encode_word(word) for word in coded.dictionary.to_pylist()]
        sizes = np.array([len(x) for x in encoded], np.int64)
        table = np.array([i for x in encoded for i in x], np.uint32)
        word = coded.indices.to_numpy()
        ids = table[ranges(starts_of(sizes)[word], sizes[word])]
        ends = np.append(0, np.cumsum(sizes[word]))
        stops = np.cumsum(words_each)
        return ids, ends[stops] - ends[stops - words_each]


class Decoder:
    """Turns ids into the vocabulary's token strings, joined by single spaces."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        tokens = content["model"]["vocab"] | {t["content"]: t["id"] for t in content["added_tokens"]}
        ordered = [""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            ordered[i] = token
        self.tokens = pa.array(ordered)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, self.tokens.take(pa.array(ids))), " ")


@lru_cache(maxsize=2)
def codec(definition: str) -> tuple[PrefixEncoder, Decoder]:
    """Encoder and decoder of a vocabulary, built once per Python worker."""
    return PrefixEncoder(definition), Decoder(definition)


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns one row per input row: the id, ``n_tokens``, ``ids`` as
    little-endian 32-bit integers and ``decoded``, the text those ids stand
    for. A null or empty text has no ids and decodes to an empty text.
    Repeated rows stay repeated and other columns are left out.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = codec(definition.value)
        for batch in by_bytes(batches):
            ids, counts = encoder.encode(batch.column("text"))
            offsets = np.append(0, 4 * np.cumsum(counts)).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(counts),
                                           [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts), packed, decoder.decode(ids, counts)],
                ["id", "n_tokens", "ids", "decoded"])

    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        encode, f"id {id_type}, n_tokens long, ids binary, decoded string").withColumnRenamed("id", id_col)
