"""Counting every message of a stream once, although its source may deliver some again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Seqs are cut into blocks of this length, each with its own state. A checkpoint fixes the length.
BLOCK_SEQS = 1 << 18


class SeenRanges:
    """Whole numbers seen so far, kept as sorted ranges without neighbours."""

    def __init__(self, firsts: list[int], lasts: list[int]):
        self.firsts, self.lasts = np.array(firsts, np.int64), np.array(lasts, np.int64)

    def add(self, numbers: np.ndarray) -> np.ndarray:
        """Where ``numbers`` has each new number first; from now on they are seen."""
        distinct, first = np.unique(numbers, return_index=True)
        place = np.searchsorted(self.firsts, distinct, "right") - 1
        known = np.zeros(len(distinct), bool)
        known[place >= 0] = distinct[place >= 0] <= self.lasts[place[place >= 0]]
        added = distinct[~known]
        firsts, lasts = np.append(self.firsts, added), np.append(self.lasts, added)
        order = np.argsort(firsts)
        firsts, lasts = firsts[order], lasts[order]
        apart = firsts[1:] > lasts[:-1] + 1
        self.firsts = firsts[np.append(True, apart)] if len(firsts) else firsts
        self.lasts = lasts[np.append(apart, True)] if len(lasts) else lasts
        return np.sort(first[~known])


def block_of(seq: Column) -> Column:
    """The block of a seq. However far apart seqs are, no block has more than ``BLOCK_SEQS`` of them."""
    return F.floor(seq / F.lit(BLOCK_SEQS)).cast("bigint")


def first_deliveries(messages: DataFrame) -> DataFrame:
    """The rows of a stream whose ``seq`` was not there before, in this micro-batch or an earlier one.

    The state has the seen seqs as ranges, block by block. A micro-batch reads and
    writes only the blocks of its own seqs. Messages that arrive in order extend
    the range of their block, so a block's state grows only with gaps. Rejected
    messages should still be among the rows: without their seqs they leave gaps.
    """
    columns = messages.columns

    def keep_new(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = SeenRanges(*(state.get if state.exists else ([], [])))
        for batch in batches:
            yield batch.iloc[seen.add(batch["seq"].to_numpy())][columns]
        state.update((seen.firsts.tolist(), seen.lasts.tolist()))

    return messages.withColumn("_block", block_of(F.col("seq"))).groupBy("_block").applyInPandasWithState(
        keep_new, messages.schema, "firsts array<bigint>, lasts array<bigint>", "append", GroupStateTimeout.NoTimeout)
