"""Benchmark passages in documents, found by greedy string tiling.

Tiling covers a test item with the longest stretches of words that it shares with a
document, each word used once, whatever their order. That catches items whose
sentences were moved around. Runs of five words are the seeds: their running hashes
are joined between documents and items, and seeds that follow each other on both
sides make up the longer matches, so no text is compared again.

Stock phrases don't multiply the work: an item's most frequent seeds, which together
can't cover enough of it, never make a document a candidate. They count once another
seed has. Places are joined as lists, one for each seed, not as pairs.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.bitmaps import broadcast_bitmap, in_bitmap
from lotline.llm.hashed_words import ALPHANUMERIC, hash_words, mix, text_slices, windows, within_text
from lotline.llm.storage import saved

SEED_WORDS = 5
#: Share of an item's words that tiles must cover.
COVERAGE = 0.5
#: Bits of the filter for document seeds (2 MB).
BITMAP_BITS = 24


def _seeds(seen: Broadcast[np.ndarray] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each seed of a text: (id, n_words, place, seed); with a bitmap, only those in it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                words = hash_words(batch.column(1)[a:b], ALPHANUMERIC)
                seeds = mix(windows(words.hashes, SEED_WORDS))
                valid = within_text(words, SEED_WORDS)
                if seen is not None:
                    valid &= in_bitmap(seen.value, seeds)
                at = np.flatnonzero(valid)
                text = words.text_of_word()[at]
                yield pa.record_batch({
                    "id": batch.column(0)[a:b].take(pa.array(text)), "n_words": words.counts[text].astype(np.int32),
                    "place": (at - words.bounds[text]).astype(np.int32), "seed": seeds[at].view(np.int64)})

    return find


def _matches(places: Iterable[tuple[int, np.ndarray]], seed: int) -> Iterator[tuple[int, int, int]]:
    """Longest runs of seeds that follow each other on both sides: (-words, place in text, place in item).

    ``places`` has each place in the text, ascending, with the sorted places in the item that have
    the same seed. Only the runs that the last place belongs to are held."""
    last, ends, runs = -2, np.zeros(0, np.int64), np.zeros(0, np.int64)
    for i, at in chain(places, [(-2, np.zeros(0, np.int64))]):
        n = np.ones(len(at), np.int64)
        over = np.ones(len(ends), bool)
        if i == last + 1 and len(ends):
            before = np.minimum(np.searchsorted(ends, at - 1), len(ends) - 1)
            longer = ends[before] == at - 1
            n[longer] += runs[before[longer]]
            over[before[longer]] = False
        for j, k in zip(ends[over].tolist(), runs[over].tolist(), strict=True):
            yield -(k + seed - 1), last - k + 1, j - k + 1
        last, ends, runs = i, at, n


def _longest_first(matches: Iterable[tuple[int, int, int]], item_words: int, seed: int) -> list[tuple[int, int, int]]:
    heap = list(matches)
    heapq.heapify(heap)
    tiles, text_used, item_used = [], set(), bytearray(item_words)
    while heap and bytes(seed) in item_used:  # some stretch of the item is still free
        n, i, j = heapq.heappop(heap)
        start = None
        if item_used.find(0, j, j - n) < 0:
            continue
        for k in range(-n + 1):
            free = k < -n and not item_used[j + k] and i + k not in text_used
            if free and start is None:
                start = k
            elif not free and start is not None:
                if k - start == -n:
                    tiles.append((i, j, -n))
                    text_used.update(range(i, i - n))
                    item_used[j: j - n] = b"\1" * -n
                elif k - start >= seed:  # what is left of a match takes its turn by length
                    heapq.heappush(heap, (start - k, i + start, j + start))
                start = None
    return tiles


def tile(places: list[tuple[int, int]], seed: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Longest non-overlapping matches (place in text, place in item, words), longest first.

    ``places`` are the pairs of places at which both sides have the same seed.
    """
    by_text = ((i, np.array([j for _, j in pairs])) for i, pairs in groupby(sorted(set(places)), lambda x: x[0]))
    return _longest_first(_matches(by_text, seed), max((j for _, j in places), default=0) + seed, seed)


def _tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tile each (id, item, item_words) given, for each shared seed, its places on both sides."""
    for batch in batches:
        counts = []
        for row in range(batch.num_rows):
            seeds = batch.column(3)[row].values
            text, item = (seeds.field(name) for name in ("places", "item_places"))
            in_item = [np.unique(x.values.to_numpy()).astype(np.int64) for x in item]
            of_seed = np.repeat(np.arange(len(text)), [len(x) for x in text])
            at = np.concatenate([x.values.to_numpy() for x in text])
            order = np.argsort(at)
            pairs = zip(at[order].tolist(), (in_item[s] for s in of_seed[order].tolist()), strict=True)
            if (np.diff(at[order]) == 0).any():  # rows with the same id but other texts
                pairs = ((i, np.unique(np.concatenate([x for _, x in same]))) for i, same in groupby(pairs, lambda x: x[0]))
            tiles = _longest_first(_matches(pairs, SEED_WORDS), batch.column(2)[row].as_py(), SEED_WORDS)
            counts.append((len(tiles), sum(n for *_, n in tiles)))
        yield pa.record_batch([*batch.columns[:3], pa.array([x[0] for x in counts], pa.int32()),
                               pa.array([x[1] for x in counts], pa.int32())],
                              names=["id", "item", "item_words", "n_tiles", "matched_words"])


def _telling(coverage: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The seeds (item, seed) of which a document must have one to cover enough of the item.

    Those that most documents have are left out as long as all of them together cover too little."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, chosen = [], []
            for item, n_words, seeds in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                covered, common = set(), True
                for s in sorted(seeds, key=lambda s: (-s["n_docs"], s["seed"])):
                    for place in s["item_places"]:
                        covered.update(range(place, place + SEED_WORDS))
                    common = common and len(covered) < coverage * n_words
                    if not common:
                        items.append(item)
                        chosen.append(s["seed"])
            yield pa.record_batch({"item": pa.array(items, pa.int64()), "seed": pa.array(chosen, pa.int64())})

    return choose


def find_contamination(df: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text",
                       coverage: float = COVERAGE) -> DataFrame:
    """Documents that hold test items: (id_col, item_id_col, item_words, n_tiles, matched_words, coverage).

    One row for each document and item of which tiles cover at least ``coverage``.
    Words are runs of letters and digits in lower case, so punctuation and line breaks
    don't matter. The items may be a table of any size: only a bitmap of fixed size is
    sent to every task, and the seeds that pass it are joined.

    Null texts hold nothing. Items of fewer than five words can't be told from chance
    and match nothing. Rows without an id are left out; rows that share an id count as
    one document or item. Other columns are ignored.
    """
    kinds = "id long, n_words int, place int, seed long"
    items = items.select(F.col(item_id_col).cast("long"), F.col(item_text_col).cast("string")).dropna()
    wanted = items.mapInArrow(_seeds(None), kinds).distinct()
    seen = broadcast_bitmap(wanted.select("seed"), BITMAP_BITS)
    found = df.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).dropna().mapInArrow(_seeds(seen), kinds)
    found = saved(found.groupBy("id", "seed").agg(F.collect_set("place").alias("places")), "seeds")
    known = wanted.groupBy(F.col("id").alias("item"), "seed").agg(
        F.max("n_words").alias("item_words"), F.collect_set("place").alias("item_places")
    ).join(found.groupBy("seed").agg(F.count("*").alias("n_docs")), "seed")
    telling = known.groupBy("item").agg(
        F.max("item_words").alias("item_words"), F.collect_list(F.struct("n_docs", "seed", "item_places")).alias("seeds")
    ).mapInArrow(_telling(coverage), "item long, seed long")
    candidates = found.select("id", "seed").join(telling, "seed").select("id", "item").distinct()
    shared = candidates.join(known, "item").join(found, ["id", "seed"])
    tiled = shared.groupBy("id", "item").agg(
        F.max("item_words").alias("item_words"), F.collect_list(F.struct("places", "item_places")).alias("seeds")
    ).mapInArrow(_tiled, "id long, item long, item_words int, n_tiles int, matched_words int")
    return tiled.withColumn("coverage", F.col("matched_words") / F.col("item_words")).filter(
        F.col("coverage") >= coverage).withColumnsRenamed({"id": id_col, "item": item_id_col})
