"""Near-duplicate documents: MinHash candidates, pruned batch by batch, then verified.

Documents are sets of word shingles. Documents whose signatures agree on a whole
band are candidates. Their signatures are compared in batches: after each batch, a
pair goes when the posterior chance that its similarity reaches the threshold falls
below ``miss``. What is left is decided on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.bitmaps import broadcast_bitmap, in_bitmap
from lotline.llm.components import connected_components
from lotline.llm.hashed_words import SPACED_LOWER, hash_words, mix, text_slices, windows, within_text
from lotline.llm.storage import saved

SHINGLE_WORDS = 5
THRESHOLD = 0.75
#: Bands and hashes in a band: a pair at the threshold shares no band with a chance of 5e-6.
BANDS, BAND_HASHES = 32, 4
#: Hashes compared before the posterior is looked at again.
BATCH = 16
#: A pair is dropped when its chance of reaching the threshold is below this.
MISS = 1e-5
#: Bits (as a power of two) of the filter that finds the texts to compare.
ID_BITS = 27

_SEEDS = np.random.default_rng(8).integers(1, 1 << 32, (BANDS * BAND_HASHES, 2), dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes (52 bits) of at most 4096 texts, one after the other, and the set sizes.

    A text with fewer words than a shingle has its whole word sequence as only member.
    """
    words = hash_words(texts, SPACED_LOWER)
    text = words.text_of_word()
    full = within_text(words, size)
    h, at = windows(words.hashes, size)[full], text[: len(full)][full]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        whole = [windows(words.hashes[words.bounds[i]: words.bounds[i + 1]], int(words.counts[i]))[0] for i in short]
        h = np.concatenate([h, mix(np.array(whole, np.uint64) + words.counts[short].astype(np.uint64))])
        at = np.concatenate([at, short])
    packed = np.sort((at.astype(np.uint64) << np.uint64(52)) | (mix(h) >> np.uint64(12)))
    if len(packed):
        packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])]
    sizes = np.bincount((packed >> np.uint64(52)).astype(np.int64), minlength=len(texts))
    return packed & np.uint64((1 << 52) - 1), sizes


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in text_slices(batch.column(1)):
            members, sizes = shingle_sets(batch.column(1)[a:b])
            some = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[some]
            least = np.empty((len(some), len(_SEEDS)), np.uint32)
            key = np.zeros(b - a, np.int64)
            if len(some):
                low = (members >> np.uint64(20)).astype(np.uint32)
                for j, (flip, factor) in enumerate(_SEEDS):
                    least[:, j] = np.minimum.reduceat((low ^ flip) * factor, starts)
                key[some] = np.add.reduceat(mix(members), starts).view(np.int64)
            bands = least.reshape(len(some), BANDS, BAND_HASHES).astype(np.uint64)
            band_keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
            for j in range(BAND_HASHES):
                band_keys = mix(band_keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, j])
            lists = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
            marks = (least & np.uint32(255)).astype(np.uint8)  # the high bits of a minimum are mostly 0
            yield pa.record_batch({
                "id": batch.column(0)[a:b],
                "n_shingles": pa.array(sizes.astype(np.int64)),
                "set_key": pa.array(key),
                "bands": pa.ListArray.from_arrays(lists, band_keys.reshape(-1).view(np.int64)),
                "signature": pa.Array.from_buffers(
                    pa.binary(), b - a,
                    [None, pa.py_buffer(np.concatenate([[0], np.cumsum(np.where(sizes > 0, len(_SEEDS), 0))]).astype(np.int32)),
                     pa.py_buffer(marks.tobytes())]),
                "band_marks": pa.array([x.tobytes() for x in np.split(
                    band_keys.astype(np.uint32).reshape(-1), lists[1:-1])], pa.binary()),
            })


def least_matches(threshold: float, miss: float, hashes: int) -> int:
    """Fewest equal hashes of so many that leave a pair in the running.

    With every similarity equally likely beforehand, the chance that a pair with m
    equal hashes of n reaches t is that of at most m successes in n + 1 trials at t.
    Signatures keep one byte a hash, so unequal hashes agree once in 256 times.
    """
    t, below = threshold + (1 - threshold) / 256, 0.0
    for m in range(hashes + 1):
        below += comb(hashes + 1, m) * t**m * (1 - t) ** (hashes + 1 - m)
        if below >= miss:
            return m
    return hashes


class _Posterior:
    """Drops pairs of signatures batch by batch."""

    def __init__(self, threshold: float, miss: float):
        self.steps = [(n, least_matches(threshold, miss, n)) for n in range(BATCH, len(_SEEDS) + 1, BATCH)]

    def survivors(self, marks: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which of the pairs (marks[a], marks[b]) may still reach the threshold after all batches."""
        left, equal = np.arange(len(a)), np.zeros(len(a), np.int64)
        for n, least in self.steps:
            equal[left] += (marks[a[left], n - BATCH: n] == marks[b[left], n - BATCH: n]).sum(axis=1)
            left = left[equal[left] >= least]
        return left


def _marks(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, len(_SEEDS))


def _first_meeting(rows: pa.Table, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether a cell's band is the first one that the documents of each pair share, so that it is judged once."""
    here = rows.column(6).to_numpy().astype(np.uint32)[a]
    marks = np.frombuffer(b"".join(rows.column(7).to_pylist()), np.uint32).reshape(-1, BANDS)
    return np.where(marks[a] == marks[b], marks[a], here[:, None]).min(axis=1) == here


def _promising(posterior: _Posterior) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            marks = np.concatenate([_marks(batch.column(2)), _marks(batch.column(3))])
            yield batch.select([0, 1]).take(pa.array(posterior.survivors(marks, np.arange(n), np.arange(n) + n)))

    return prune


def _by_cell(work: Callable[[pa.Table], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``work`` to the rows of each cell (column 0), which follow each other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            cell = batch.column(0).to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(cell[1:] != cell[:-1]) + 1, [len(cell)]]).tolist()
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if b > a:
                    if rest and rest[0].column(0)[0].as_py() != cell[a]:
                        yield work(pa.Table.from_batches(rest))
                        rest = []
                    rest.append(batch.slice(a, b - a))
        if rest:
            yield work(pa.Table.from_batches(rest))

    return run


def _cell_pairs(rows: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a cell that aren't connected yet and have sizes close enough.

    Columns: cell, side, id, n_shingles, component, and more. Sides 0 and 1 are two
    blocks of one band's documents, to be compared with each other; side 2 is a block to
    be compared with itself.
    """
    side, _, sizes, component = (rows.column(i).to_numpy() for i in range(1, 5))
    left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    a, b = np.nonzero((component[left][:, None] != component[right])
                      & (np.minimum(sizes[left][:, None], sizes[right])
                         >= threshold * np.maximum(sizes[left][:, None], sizes[right])))
    a, b = left[a], right[b]
    once = (side[a] != 2) | (a < b)
    return a[once], b[once]


def _open_questions(posterior: _Posterior, threshold: float) -> Callable[[pa.Table], pa.RecordBatch]:
    """The documents of a cell that are in a pair which may reach the threshold."""
    def work(rows: pa.Table) -> pa.RecordBatch:
        a, b = _cell_pairs(rows, threshold)
        kept = posterior.survivors(_marks(rows.column(5)), a, b) if len(a) else a
        kept = kept[_first_meeting(rows, a[kept], b[kept])] if len(kept) else kept
        chosen = np.unique(np.concatenate([a[kept], b[kept]]))
        return rows.select(range(5)).take(pa.array(chosen)).combine_chunks().to_batches()[0] if len(chosen) else (
            pa.RecordBatch.from_pylist([], rows.select(range(5)).schema))

    return work


def _cell_links(threshold: float) -> Callable[[pa.Table], pa.RecordBatch]:
    """The pairs of a cell whose full shingle sets reach the threshold, from products of 0/1 matrices."""
    percent = round(threshold * 100)

    def work(rows: pa.Table) -> pa.RecordBatch:
        ids, sizes = rows.column(2).to_numpy(), rows.column(3).to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in rows.column(5).to_pylist()]
        _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        number = np.cumsum(times > 1) - 1  # shingles of one document only are in no intersection
        owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        shared = times[shingle] > 1
        owner, shingle = owner[shared], number[shingle[shared]]
        order = np.argsort(shingle, kind="stable")
        owner, shingle = owner[order], shingle[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for first in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, 4096):
            here = slice(*np.searchsorted(shingle, [first, first + 4096]))
            has = np.zeros((len(sets), 4096), np.float32)
            has[owner[here], shingle[here] - first] = 1
            common += has @ has.T
        a, b = _cell_pairs(rows, threshold)
        similar = 100 * common[a, b] >= percent * (sizes[a] + sizes[b] - common[a, b])
        return pa.record_batch({"src": ids[a[similar]], "dst": ids[b[similar]]})

    return work


def _similar(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    percent = round(threshold * 100)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for i in range(batch.num_rows):
                members, sizes = shingle_sets(pa.concat_arrays([batch.column(2)[i: i + 1], batch.column(3)[i: i + 1]]))
                common = len(members) - len(np.unique(members))
                keep.append(100 * common >= percent * (len(members) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return verify


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle set of each text: (id, members)."""
    for batch in batches:
        for a, b in text_slices(batch.column(1)):
            members, sizes = shingle_sets(batch.column(1)[a:b])
            parts = np.split(members, np.cumsum(sizes)[:-1])
            yield pa.record_batch({"id": batch.column(0)[a:b], "members": pa.array([x.tobytes() for x in parts], pa.binary())})


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents named in ``ids`` (id), and a few others, without a shuffle of all texts."""
    wanted = broadcast_bitmap(ids.select(F.xxhash64("id")), ID_BITS)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select([0, 1]).filter(pa.array(in_bitmap(wanted.value, batch.column(2).to_numpy().view(np.uint64))))

    return docs.filter("id is not null").select("id", "text", F.xxhash64("id")).mapInArrow(choose, "id long, text string")


def _linked(near: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (src, dst) of ``near`` whose full shingle sets reach the threshold."""
    wanted = near.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    texts = saved(_texts_of(docs, wanted).join(wanted, "id", "left_semi"), "texts")
    return saved(
        near.join(texts.toDF("src", "a"), "src").join(texts.toDF("dst", "b"), "dst")
        .select("src", "dst", "a", "b").mapInArrow(_similar(threshold), "src long, dst long"), "links")


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD,
                    miss: float = MISS, block: int = 512) -> DataFrame:
    """Groups of near-duplicate documents: (id_col, n_shingles, component_id, kept).

    ``df`` has an integer id and a text. Documents are linked when the Jaccard
    similarity of their sets of 5-word shingles is at least ``threshold``;
    ``component_id`` is the smallest id that links reach, and ``kept`` marks that one
    document of each group. Equal sets are joined first and count as one document
    from then on. Links are then found in two passes:

    1. In each band, every document is compared with the band's first one. That alone
       connects most groups, with as many pairs as documents.
    2. Bands whose documents are still in different components are compared within
       themselves, in cells of at most two blocks of about ``block`` documents. A pair is
       judged in one band only, however many it shares, and
       only links between different components come out. Many versions of one text
       that are a little less similar than the threshold cost arithmetic there, but no
       row for each pair.

    No pair is skipped for the size of its group. A pair at the threshold is missed
    with a chance of about 2e-5: that it shares no band, or that its posterior dips
    below ``miss`` on the way.

    A null or empty text has no shingles and is linked with nothing. Rows without an id
    are returned as kept, with a null component. Rows that share an id count as one
    document. Other columns are ignored.
    """
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    prints = saved(docs.mapInArrow(_fingerprints, "id long, n_shingles long, set_key long, bands array<long>, "
                                                  "signature binary, band_marks binary"), "prints")
    usable = prints.filter("n_shingles > 0 and id is not null")
    classes = saved(usable.groupBy("set_key", "n_shingles").agg(F.min("id").alias("first")), "classes")
    firsts = saved(usable.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
                   .dropDuplicates(["id"]), "firsts")

    rows = firsts.select("id", "n_shingles", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.min(F.struct("id", "n_shingles")).alias("pivot"), F.count("*").alias("members"))
    members = saved(rows.join(shared.filter("members > 1"), "band")
                    .select("band", "id", "n_shingles", F.col("pivot.id").alias("pivot"),
                            F.col("pivot.n_shingles").alias("pivot_shingles"), "members"), "members")
    stars = members.filter((F.col("id") != F.col("pivot")) & (
        F.least("n_shingles", "pivot_shingles") >= threshold * F.greatest("n_shingles", "pivot_shingles")
    )).select(F.col("pivot").alias("src"), F.col("id").alias("dst")).distinct()
    signatures, posterior = firsts.select("id", "signature"), _Posterior(threshold, miss)
    near = saved(stars.join(signatures.toDF("src", "a"), "src").join(signatures.toDF("dst", "b"), "dst")
                 .select("src", "dst", "a", "b").mapInArrow(_promising(posterior), "src long, dst long"), "near")
    links = _linked(near, docs, threshold)
    component = saved(connected_components(links), "components")

    placed = members.join(component, F.col("id") == F.col("node"), "left").select(
        "band", "id", "n_shingles", "members", F.coalesce("component", "id").alias("component"))
    split = placed.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a < b")
    placed = saved(placed.join(split.select("band"), "band"), "split")
    blocks = F.ceil(F.col("members") / block).cast("int")
    mine = F.pmod(F.xxhash64("id"), blocks).cast("int")
    cells = placed.withColumn("mine", mine).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))).join(firsts.select("id", "signature", "band_marks"), "id").select(
        F.xxhash64("band", F.least("mine", "other"), F.greatest("mine", "other")).alias("cell"),
        F.when(F.col("mine") == F.col("other"), 2).when(F.col("mine") < F.col("other"), 0).otherwise(1).alias("side"),
        "id", "n_shingles", "component", "signature", "band", "band_marks")
    in_cells = lambda rows: rows.repartition("cell").sortWithinPartitions("cell")
    unclear = saved(in_cells(cells).mapInArrow(_by_cell(_open_questions(posterior, threshold)),
                                               "cell long, side int, id long, n_shingles long, component long"), "unclear")
    sets = saved(_texts_of(docs, unclear.select("id")).mapInArrow(_sets, "id long, members binary").dropDuplicates(["id"]), "sets")
    more = saved(in_cells(unclear.join(sets, "id").select(*unclear.columns, "members"))
                 .mapInArrow(_by_cell(_cell_links(threshold)), "src long, dst long").distinct(), "links")
    component = saved(connected_components(links.union(more)), "components")

    groups = classes.join(component, F.col("first") == F.col("node"), "left").select(
        "set_key", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    return prints.select("id", "set_key", "n_shingles").join(groups, ["set_key", "n_shingles"], "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"))
