"""Packing tokenised documents into as few sequences of a fixed length as possible."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import by_bytes, ranges, starts_of
from ledgerline.llm.tokens import encoder, read_definition
from ledgerline.session import materialize

PIECE_SCHEMA = "piece int, start long, length int, ids binary"


class Placement(NamedTuple):
    """Where the pieces of one length with ranks from ``rank`` on go.

    ``per_sequence`` of them share a sequence, the first at ``offset``; the
    next ones take the following sequences.
    """

    length: int
    rank: int
    sequence: int
    per_sequence: int
    offset: int


class OpenSequences:
    """Sequences with room left, under a segment tree over their remaining capacity.

    Sequences in the same state are kept as one range of numbers, so the size
    of this structure depends on the capacity, never on the number of pieces.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.filled = [False] * (2 * self.leaves)

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.filled[node] = bool(self.ranges[room])
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def put(self, room: int, first: int, count: int) -> None:
        if count:
            self.ranges[room].append((first, count))
            self._mark(room)

    def take_tightest(self, least: int) -> tuple[int, int, int] | None:
        """Remove a range of sequences with the least room that is at least ``least``."""
        node = least + self.leaves
        while not self.filled[node]:
            while node % 2:  # a right child: all to the right lies beyond its ancestors
                node //= 2
            if node <= 1:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        first, count = self.ranges[room].pop()
        self._mark(room)
        return room, first, count


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Place ``counts[length]`` pieces of every length, longest first, each in the tightest open sequence.

    Equal pieces are placed together, so the work depends on the number of
    distinct lengths, at most ``capacity``.
    """
    placements, opened = [], 0
    free = OpenSequences(capacity)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            found = free.take_tightest(length)
            if found is None:
                each = capacity // length
                found = capacity, opened, -(-left // each)
                opened += found[2]
            room, first, count = found
            each = room // length
            full = min(count, left // each)
            if full:
                placements.append(Placement(length, rank, first, each, capacity - room))
                free.put(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            first, count = first + full, count - full
            if count and left:
                placements.append(Placement(length, rank, first, each, capacity - room))
                free.put(room - left * length, first, 1)
                left, first, count = 0, first + 1, count - 1
            free.put(room, first, count)
    return placements


def tokenize_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut those longer than ``capacity``.

    Returns one row per piece: the id, ``piece`` from 0, ``start`` (the
    document's ids before it), ``length`` and ``ids`` as little-endian 32-bit
    integers. Only the first piece of a cut document is shorter than
    ``capacity``. A null or empty text is the end id alone.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(vocabulary))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(definition.value)
        for batch in by_bytes(batches):
            ids, counts = known.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            counts = counts + 1
            pieces = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), pieces)
            number = ranges(np.zeros_like(pieces), pieces)
            short = counts - (pieces - 1) * capacity
            start = np.where(number == 0, 0, short[row] + (number - 1) * capacity)
            length = np.where(number == 0, short[row], capacity)
            offsets = 4 * np.append(starts_of(length), length.sum())
            packed = pa.Array.from_buffers(pa.large_binary(), len(length),
                                           [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(number.astype(np.int32)), pa.array(start),
                 pa.array(length.astype(np.int32)), packed.cast(pa.binary())],
                ["id", "piece", "start", "length", "ids"])

    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(cut, f"id {id_type}, {PIECE_SCHEMA}").withColumnRenamed("id", id_col)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there, by best-fit decreasing.

    ``pieces`` has a ``length`` of 1 to ``capacity`` in each row; the result
    has the same rows and columns and these two, which replace columns of
    ``pieces`` with their names. Sequences are filled from
    offset 0 without gaps. Only the count of pieces per length, at most
    ``capacity`` numbers, reaches the driver. An empty table stays empty;
    equal rows are pieces of their own.

    The pieces are written once to the shared checkpoint folder, as their
    numbering must not change when an executor is lost.
    """
    spark = pieces.sparkSession
    # Pieces of one length are ranked within groups, so that a frequent length is no single task.
    kept = pieces.drop("sequence_id", "offset")
    numbered = materialize(kept.select(F.struct("*").alias("piece"), "length", F.spark_partition_id().alias("part"),
                                       F.monotonically_increasing_id().alias("number")))
    part_sizes = numbered.groupBy("length", "part").agg(F.count("*").alias("size"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part_starts = part_sizes.select("length", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in numbered.groupBy("length").agg(F.count("*").alias("n")).collect()}
    table = pd.DataFrame(best_fit_decreasing(counts, capacity), columns=Placement._fields)
    table = table.sort_values(["length", "rank"], ignore_index=True)
    rules = spark.sparkContext.broadcast(table)

    @F.pandas_udf("sequence_id long, offset int")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        known = rules.value
        # One ascending key for the pair of length and rank.
        key = known["length"].to_numpy() * (1 << 50) + known["rank"].to_numpy()
        rule = known.iloc[np.searchsorted(key, length.to_numpy() * (1 << 50) + rank.to_numpy(), "right") - 1]
        beyond = rank.to_numpy() - rule["rank"].to_numpy()
        each = rule["per_sequence"].to_numpy()
        return pd.DataFrame({"sequence_id": rule["sequence"].to_numpy() + beyond // each,
                             "offset": rule["offset"].to_numpy() + beyond % each * length.to_numpy()})

    in_part = Window.partitionBy("length", "part").orderBy("number")
    ranked = (numbered.withColumn("rank", F.row_number().over(in_part) - 1)
              .join(part_starts, ["length", "part"])
              .withColumn("place", place(F.col("length").cast("long"), F.col("rank") + F.col("before"))))
    return ranked.select("piece.*", "place.sequence_id", "place.offset")
