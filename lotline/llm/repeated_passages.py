"""Passages that repeat across documents, by parsing each against the text before it.

Relative Lempel-Ziv parsing writes a document as factors copied from a reference.
Here every block of documents is a reference: its 20-word windows are indexed by
hash, and the indexes of all blocks meet in one shuffle that finds an earlier place
of each window. The parser then reads a document's windows in order. A factor starts
at the first window that has a source, and goes on greedily while the next window
follows in the same source. Then the next factor starts, with the very next window:
so passages that straddle the boundary of two factors are found as well.

Most windows occur once. They are left out beforehand: a window can only repeat if
the smallest hash of its 8-word pieces does, and a bitmap tells which of those were
seen twice. It grows with their number up to a fixed size. It has false alarms, which
cost time, but no misses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.bitmaps import broadcast_bitmap, in_bitmap
from lotline.llm.hashed_words import SPACED, Words, hash_words, mix, text_slices, windows, within_text
from lotline.llm.storage import saved

WINDOW_WORDS = 20
PIECE_WORDS = 8
#: The bitmap has at least 64 bits for each piece seen twice, until it has 2**29 bits (64 MB).
BITS_PER_PIECE, MAX_BITMAP_BITS = 64, 29
FACTORS = "factors array<struct<start: int, words: int, source_id: long, source_start: int>>"


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values, reach = best(values[:-reach], values[reach:]), reach * 2
    return best(values[: len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the 8-word pieces, the smallest one in each window, and which windows lie in one text."""
    pieces = windows(words.hashes, PIECE_WORDS)
    return pieces, _sliding(pieces, WINDOW_WORDS - PIECE_WORDS + 1, np.minimum), within_text(words, WINDOW_WORDS)


def _anchor_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchor hashes with 1, or 2 if a batch has them at several places."""
    span = WINDOW_WORDS - PIECE_WORDS + 1
    for batch in batches:
        for a, b in text_slices(batch.column(0)):
            words = hash_words(batch.column(0)[a:b], SPACED)
            if len(words.hashes) >= WINDOW_WORDS:
                pieces, least, valid = _anchors(words)
                edge = np.zeros(span - 1, np.uint64)
                highest = _sliding(np.concatenate([edge, np.where(valid, least, np.uint64(0)), edge]), span, np.maximum)
                found, times = np.unique(pieces[pieces == highest], return_counts=True)
                yield pa.record_batch({"anchor": found.view(np.int64), "times": np.minimum(times, 2).astype(np.int32)})


def _seen_twice(texts: DataFrame) -> Broadcast[np.ndarray]:
    """A bitmap of the anchors with two places or more."""
    twice = saved(texts.mapInArrow(_anchor_counts, "anchor long, times int").groupBy("anchor")
                  .agg(F.sum("times").alias("times")).filter("times > 1").select("anchor"), "anchors")
    return broadcast_bitmap(twice, min(MAX_BITMAP_BITS, max(16, (twice.count() * BITS_PER_PIECE).bit_length())))


def _indexed(seen: Broadcast[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The window index of each block: the first place of each window, and runs copied from the same block.

    Rows are (key, id, start, n, source_start). With n = 0, the window with hash ``key``
    starts at word ``start``. Else n windows in a row are copies of those from word
    ``source_start`` on in the document with id ``key``.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = seen.value
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                words = hash_words(batch.column(1)[a:b], SPACED)
                if len(words.hashes) < WINDOW_WORDS:
                    continue
                _, least, valid = _anchors(words)
                valid &= in_bitmap(bitmap, least)
                at = np.flatnonzero(valid)
                if not len(at):
                    continue
                text = words.text_of_word()[at]
                ids, start = batch.column(0)[a:b].to_numpy()[text], at - words.bounds[text]
                h = mix(windows(words.hashes, WINDOW_WORDS)[at])
                order = np.lexsort((start, ids, h))
                again = np.zeros(len(at), bool)
                again[order[1:]] = (h[order[1:]] == h[order[:-1]]) & (
                    (ids[order[1:]] != ids[order[:-1]]) | (start[order[1:]] != start[order[:-1]]))
                # places equal to an earlier row's (a repeated row) follow what that row got
                first = np.flatnonzero(~again)
                copies = np.flatnonzero(again)
                before = np.empty(len(at), np.int64)
                before[order[1:]] = order[:-1]
                source = before[copies]  # the nearest earlier place of the same window
                new_run = np.ones(len(copies), bool)
                new_run[1:] = ((np.diff(at[copies]) != 1) | (np.diff(at[source]) != 1) | (text[copies[1:]] != text[copies[:-1]])
                               | (text[source[1:]] != text[source[:-1]]))
                runs, source = copies[new_run], source[new_run]
                lengths = np.diff(np.append(np.flatnonzero(new_run), len(copies)))
                rows = np.concatenate([first, runs])
                none = np.zeros(len(first), np.int32)
                yield pa.record_batch({
                    "key": np.concatenate([h[first].view(np.int64), ids[source]]),
                    "id": ids[rows],
                    "start": start[rows].astype(np.int32),
                    "n": np.concatenate([none, lengths.astype(np.int32)]),
                    "source_start": np.concatenate([none, start[source].astype(np.int32)]),
                })

    return index


def copied_windows(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Windows with an earlier copy: (id, start, n, source_id, source_start), n in a row, in words from 0."""
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    docs = docs.filter("id is not null and text is not null")
    found = docs.mapInArrow(_indexed(_seen_twice(docs.select("text"))), "key long, id long, start int, n int, source_start int")
    # ids of one block's sources among the keys don't disturb: only rows with n = 0 are index entries
    earliest = F.expr("min(if(n = 0, struct(id, start), null)) over (partition by key)")
    return found.withColumn("earliest", earliest).filter((F.col("n") > 0) | (F.col("earliest") < F.struct("id", "start"))).select(
        "id", "start", F.greatest("n", F.lit(1)).alias("n"), F.when(F.col("n") > 0, F.col("key")).otherwise(F.col("earliest.id"))
        .alias("source_id"), F.when(F.col("n") > 0, F.col("source_start")).otherwise(F.col("earliest.start")).alias("source_start"))


def _parse(start: np.ndarray, n: np.ndarray, source: np.ndarray, source_start: np.ndarray) -> tuple[np.ndarray, ...]:
    """Greedy factors (start, words, source, source_start) of one document from its copied windows."""
    order = np.lexsort((source_start, source, -n, start))
    start, n, source, source_start = (x[order] for x in (start, n, source, source_start))
    new = np.ones(len(start), bool)
    new[1:] = ((start[1:] != start[:-1] + n[:-1]) | (source[1:] != source[:-1])
               | (source_start[1:] != source_start[:-1] + n[:-1]))
    first = np.flatnonzero(new)
    end = (start + n)[np.append(first[1:], len(start)) - 1]
    further = np.ones(len(first), bool)  # rows that share an id bring their windows twice
    further[1:] = end[1:] > np.maximum.accumulate(end)[:-1]
    first, end = first[further], end[further]
    return start[first], end - start[first] + (WINDOW_WORDS - 1), source[first], source_start[first]


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns id, text and four lists of copied windows: the text without its factors, and these."""
    for batch in batches:
        ids, texts, *lists = batch.columns
        out: list[tuple[int, int, str]] = []
        factors = [[np.zeros(0, np.int64)] * 4]
        for i in range(batch.num_rows):
            words = (texts[i].as_py() or "").encode().split()
            n, found = len(words), factors[0]
            if lists[0][i].is_valid and len(lists[0][i]):
                found = _parse(*(np.asarray(x[i].values).astype(np.int64) for x in lists))
                depth = np.zeros(n + 1, np.int64)
                np.add.at(depth, found[0], 1)
                np.add.at(depth, found[0] + found[1], -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(depth[:n]) == 0).tolist()]
            factors.append(found)
            out.append((n, n - len(words), b" ".join(words)))
        bounds = np.cumsum([len(f[0]) for f in factors]).astype(np.int32)
        columns = [pa.array(np.concatenate(x), kind) for x, kind in zip(
            zip(*factors, strict=True), (pa.int32(), pa.int32(), pa.int64(), pa.int32()), strict=True)]
        yield pa.record_batch({
            "id": ids, "n_words": pa.array([x[0] for x in out], pa.int64()),
            "n_removed": pa.array([x[1] for x in out], pa.int64()),
            "kept_text": pa.array([x[2].decode() for x in out], pa.string()),
            "factors": pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(
                columns, ["start", "words", "source_id", "source_start"])),
        })


def remove_repeated_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without the words of repeated passages: (id_col, n_words, n_removed, kept_text, factors).

    ``df`` has an integer id and a text. Words are what stands between white space. A
    word goes if it lies in a window of 20 consecutive words that also starts earlier:
    in a document with a smaller id, or before in the same one. The first occurrence
    of a passage stays. Kept words are joined by one space. ``factors`` are the removed
    passages in order, each with its first word, its number of words, and the id and
    first word of an earlier copy. They can overlap.

    A null text has no words. Rows without an id are returned whole and count as no
    source. Rows that share an id and a text count as one document, so they don't
    remove each other. Other columns are ignored.
    """
    names = ["start", "n", "source_id", "source_start"]
    copied = copied_windows(df, id_col, text_col).groupBy("id").agg(F.collect_list(F.struct(*names)).alias("copied"))
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return docs.join(copied, "id", "left").select("id", "text", *[F.col(f"copied.{c}").alias(c) for c in names]).mapInArrow(
        _without, f"id long, n_words long, n_removed long, kept_text string, {FACTORS}").withColumnRenamed("id", id_col)
