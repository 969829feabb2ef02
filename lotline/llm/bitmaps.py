"""Bitmaps of hashes: a filter of fixed size that every task can hold."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_bitmap(hashes: DataFrame, bits: int) -> Broadcast[np.ndarray]:
    """A broadcast bitmap of 2**bits bits with a bit for each value of the one long column of ``hashes``.

    Its size doesn't depend on the rows: they are merged into words of 64 bits before
    the driver gets them. A full bitmap lets everything pass, so it may only save work.
    """
    bit = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - bits)
    filled = hashes.select(F.shiftrightunsigned(bit, 6).alias("word"),
                           F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))
                           .alias("mask"))
    filled = filled.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    words = np.zeros(1 << (bits - 6), np.uint64)
    words[filled.column("word").to_numpy()] = filled.column("mask").to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(words)


def in_bitmap(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash (uint64) is set."""
    bit = hashes >> np.uint64(64 - (len(words).bit_length() + 5))
    return (words[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
