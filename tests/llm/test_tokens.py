import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerline.llm import bpe, packing, tokens

# Invented fragments that meet in odd ways: special strings, white space of all kinds, combined letters.
FRAGMENTS = [" ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "　", "a", "the", "THE", "'s", "é", "é", "İ", "Σ",
             "ß", "1", "23", "½", "漢字", "😀", ".", "----", "<|endoftext|>", "<|", "</w>", "\x00"]


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def odd_texts(count=3000):
    pick = random.Random(1)
    return ["".join(pick.choices(FRAGMENTS, k=pick.randint(0, 12))) for _ in range(count)] + [
        "", None, "x" * 3000, " " * 500, "=" * 500]


def split(ids, counts):
    return [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]


def test_byte_level_ids_equal_the_library(folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    texts, library = odd_texts(), Tokenizer.from_file(path)
    want = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert split(*tokens.encoder(tokens.read_definition(path)).encode(pa.array(texts))) == want


def test_long_texts_and_long_white_space_equal_the_library(folder, monkeypatch):
    path = os.path.join(folder, "byte_bpe_50k.json")
    encoder, library = tokens.encoder(tokens.read_definition(path)), Tokenizer.from_file(path)
    texts = [f"a{space * 2_000_000}{after}" for space in " \t\n" for after in ("", "b", "<|endoftext|> c")]
    texts += ["many  words in a row " * 9000, "x" * 100_000 + " " * 10_000, "\x1c" * 30_000 + " a", " \n　" * 9000 + "é"]
    monkeypatch.setattr(tokens, "CALL_CHARS", 5000)
    for text in texts:
        ids, counts = encoder.encode(pa.array(["a b", text, None]))
        assert split(ids, counts)[1] == library.encode(text, add_special_tokens=False).ids


def test_prefix_encoding_and_decoding_equal_the_library(folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    texts, library = odd_texts(), Tokenizer.from_file(path)
    want = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    encoder, decoder = bpe.codec(tokens.read_definition(path))
    ids, counts = encoder.encode(pa.array(texts))
    assert split(ids, counts) == want
    assert decoder.decode(ids, counts).to_pylist() == [library.decode(x, skip_special_tokens=False) for x in want]


def test_counts_keep_every_row_and_ignore_clashing_columns(spark, folder):
    rows = [(1, "a word", 5), (1, "a word", 5), (2, None, 5), (None, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    path = os.path.join(folder, "byte_bpe_50k.json")
    got = tokens.count_tokens(docs, path, 1).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, 6, 2, True), (1, 6, 2, True), (2, 0, 0, False), (None, 0, 0, False)], key=str)
    assert tokens.count_tokens(docs.limit(0), path, 1).count() == 0


def sequential_best_fit(lengths, capacity):
    """Sequences used when pieces are placed one at a time."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - length)
    return len(rooms)


def test_placing_equal_pieces_together_is_best_fit_decreasing():
    pick = random.Random(2)
    for _ in range(200):
        capacity = pick.randint(1, 40)
        lengths = [pick.randint(1, capacity) for _ in range(pick.randint(0, 80))]
        placed = packing.best_fit_decreasing({x: lengths.count(x) for x in lengths}, capacity)
        assert len({rule.sequence for rule in placed}) <= sequential_best_fit(lengths, capacity)


def test_packed_pieces_fill_sequences_without_gaps(spark, folder):
    rows = [(k, " word" * (k % 23)) for k in range(300)] + [(300, None), (7, "copy"), (7, "copy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = os.path.join(folder, "byte_bpe_50k.json")
    pieces = packing.pack(packing.tokenize_pieces(docs, path, 2, 16), 16).toPandas()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    ends = (ordered["offset"] + ordered["length"]).where(ordered["sequence_id"].shift(-1) == ordered["sequence_id"], 0)
    assert (ordered["offset"] == ends.shift(fill_value=0)).all()
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 16
    assert pieces["sequence_id"].nunique() == sequential_best_fit(pieces["length"].tolist(), 16)
    whole = pieces[pieces["doc_id"] == 22].sort_values("piece")
    ids = Tokenizer.from_file(path).encode(" word" * 22, add_special_tokens=False).ids + [2]
    assert zlib.crc32(b"".join(map(bytes, whole["ids"]))) == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert packing.pack(packing.tokenize_pieces(docs.limit(0), path, 2, 16), 16).count() == 0
    named = spark.createDataFrame([(3, "x", 1, 1, 1)], "length int, offset string, part int, number int, place int")
    packed = packing.pack(named, 16)
    assert packed.columns == ["length", "part", "number", "place", "sequence_id", "offset"]
    assert packed.first()["offset"] == 0


def test_pipeline_sequences_hold_the_tokens_of_every_text(spark, folder):
    texts = {1: "a few words", 2: " long" * 2500, 3: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").orderBy("doc_id", "piece").collect()
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc_id, text in texts.items():
        ids = np.frombuffer(b"".join(bytes(p["ids"]) for p in pieces if p["doc_id"] == doc_id), "<u4").tolist()
        assert ids == [*library.encode(text, add_special_tokens=False).ids, corpus_pipeline.END_OF_TEXT]
