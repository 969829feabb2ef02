"""Phrases whose words stand together more often than chance, from a weighted de Bruijn graph.

The nodes of the graph are word sequences, its edges the longest phrases looked at (five
words), which lead from their first four words to their last four. Only edges are counted
in the texts. What flows through a node gives the count of its shorter phrase: the edges
that leave it, and the places where a piece of text ends in it. A node whose whole flow
takes one edge lies on an unbranched path and is no phrase of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.bitmaps import broadcast_bitmap, in_bitmap
from lotline.llm.hashed_words import byte_table, hash_words, mix, text_slices
from lotline.llm.storage import saved

#: Words of an edge, and so of the longest phrase.
LONGEST = 5
#: A phrase counts from so many occurrences on.
MIN_COUNT = 100
#: Bits (as a power of two) of the filter of frequent word pairs. A full filter only costs work.
PAIR_BITS = 27
#: Bytes of text that a task reads at a time; each word of them takes some 100 bytes of memory.
READ_BYTES = 2 << 20

_WORD = byte_table(b" \t", lower=False)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_KEYS = [f"w{i}" for i in range(1, LONGEST + 1)]


def _keys(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each non-empty string without white space."""
    return hash_words(pc.binary_join_element_wise(strings, "", " "), _WORD).hashes


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts (lang, text) at a time: the distinct words of each language (lang, word, key),
    then for each occurrence the row of its word, the word's key, and whether the next one is in the same piece."""
    for batch in batches:
        for a, b in text_slices(batch.column(1), READ_BYTES):
            pieces = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(batch.column(1)[a:b], "")), "[.,;:!?\n-\r]")
            words = pc.split_pattern_regex(pieces.flatten(), "[ \t]+")
            word, piece = words.flatten(), pc.list_parent_indices(words)
            some = pc.not_equal(word, "")
            word, piece = word.filter(some).dictionary_encode(), piece.filter(some).to_numpy()
            if not len(piece):
                continue
            lang = batch.column(0)[a:b].dictionary_encode()
            text = pc.list_parent_indices(pieces).to_numpy()[piece]
            n = len(word.dictionary)
            both = lang.indices.to_numpy()[text].astype(np.int64) * n + word.indices.to_numpy()
            rows, row = np.unique(both, return_inverse=True)
            lang_keys = hash_words(pc.binary_join_element_wise(lang.dictionary, "_", ""), byte_table(b"", lower=False)).hashes
            key = mix(_keys(word.dictionary)[rows % n] * _STEP + lang_keys[rows // n])
            distinct = pa.table({"lang": lang.dictionary.take(pa.array(rows // n)),
                                 "word": word.dictionary.take(pa.array(rows % n)), "key": key.view(np.int64)})
            yield distinct, row, key[row], np.append(piece[1:] == piece[:-1], False)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for distinct, row, _, _ in _read(batches):
        yield from distinct.append_column("count", pa.array(np.bincount(row))).combine_chunks().to_batches()


def _pairs(key: np.ndarray) -> np.ndarray:
    """A hash of each word with its next one (the last with itself)."""
    return mix(key * _STEP + np.append(key[1:], key[-1:]))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, key, joined in _read(batches):
        pair, count = np.unique(_pairs(key)[joined], return_counts=True)
        yield pa.record_batch({"pair": pair.view(np.int64), "count": count})


def _count_edges(frequent: Broadcast[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """At each word, the phrase of five words that starts there, or what comes before the end of
    its piece or before a pair of words too rare for any phrase; unused places are 0."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, key, joined in _read(batches):
            onward = joined & in_bitmap(frequent.value, _pairs(key))
            starts = np.flatnonzero(onward)
            if not len(starts):
                continue
            edge, inside, code = np.zeros((LONGEST, len(starts)), np.uint64), np.ones(len(starts), bool), key[starts]
            edge[0] = code
            for j in range(1, LONGEST):
                inside &= onward[np.minimum(starts + j - 1, len(key) - 1)]
                edge[j] = np.where(inside, key[np.minimum(starts + j, len(key) - 1)], 0)
                code = mix(code * _STEP + edge[j])
            edge = edge[:, np.argsort(code, kind="stable")]
            first = np.flatnonzero(np.append(True, (edge[:, 1:] != edge[:, :-1]).any(axis=0)))
            yield pa.record_batch({k: column[first].view(np.int64) for k, column in zip(_KEYS, edge, strict=True)}
                                  | {"count": np.diff(np.append(first, len(starts)))})

    return work


def _node_flow(min_count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of all phrases that start an edge, from edges in sorted order.

    Equal beginnings follow each other, so their sum is known at once, but for the first
    and last of a batch: those come out whatever their count, to be added up later.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, count = [batch.column(i).to_numpy() for i in range(LONGEST)], batch.column(LONGEST).to_numpy()
            new, found = np.zeros(len(count), bool), []
            new[0] = True
            new[1:] = keys[0][1:] != keys[0][:-1]
            for k in range(1, LONGEST):
                new[1:] |= keys[k][1:] != keys[k][:-1]
                first = np.flatnonzero(new)
                flow = np.add.reduceat(count, first)
                kept = flow >= min_count
                kept[[0, -1]] = True
                kept &= keys[k][first] != 0
                found.append([column[first[kept]] if i <= k else np.zeros(kept.sum(), np.int64)
                              for i, column in enumerate(keys)] + [flow[kept]])
            yield pa.record_batch([np.concatenate(x) for x in zip(*found, strict=True)], names=[*_KEYS, "count"])

    return work


def _exact(*factors: str) -> Column:
    """A product of whole numbers of up to 38 digits."""
    first, *rest = [F.col(x).cast("decimal(19,0)") for x in factors]
    for x in rest:
        first = (first * x).cast("decimal(38,0)")
    return first


def _ranked(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` rows of each language with their rank.

    Scores are counted in coarse classes first. Only classes that reach the top are
    sorted, each by itself, so that no task gets a whole language.
    """
    phrases = phrases.withColumn("class", F.floor(F.log2(F.col("score") + 1) * 8))
    sizes = phrases.groupBy("lang", "class").agg(F.count("*").alias("size"))
    above = Window.partitionBy("lang").orderBy(F.desc("class")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = saved(sizes.withColumn("above", F.coalesce(F.sum("size").over(above), F.lit(0))).filter(F.col("above") < top), "classes")
    within = Window.partitionBy("lang", "class").orderBy(F.desc("score"), F.desc("a"), "phrase")
    rank = F.col("above") + F.row_number().over(within)
    return phrases.join(sizes, ["lang", "class"]).withColumn("rank", rank).filter(F.col("rank") <= top)


def mine_collocations(df: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT,
                      absorbed: int = 100, top: int = 2000) -> DataFrame:
    """The strongest phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase is two to five words in a row within a piece of text. Pieces end at
    ``.,;:!?`` and line breaks, words at spaces and tabs; A-Z are lower-cased. ``a`` is how
    often the phrase occurs, ``n`` the number of words of its language. The score is
    floor(1000 * a * n / (l * r)), where l and r count the two parts of the phrase, cut where that
    score is lowest (then: leftmost). Phrases under ``min_count`` don't count, nor do
    those inside a longer phrase that has at least ``absorbed`` percent of their count.
    Ranks go by score, then count, then the phrase in byte order.

    Rows without a language count as ``und``, rows without a text as empty; equal rows each
    count. An empty table gives no rows. Other columns are ignored. Words are told apart by
    64-bit hashes until the last step.
    """
    docs = df.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    words = saved(docs.mapInArrow(_count_words, "lang string, word string, key long, count long")
                  .groupBy("lang", "word", "key").agg(F.sum("count").alias("count")), "words")
    totals = saved(words.groupBy("lang").agg(F.sum("count").alias("n")), "totals")
    words = words.filter(F.col("count") >= min_count)

    pairs = docs.mapInArrow(_count_pairs, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    frequent = broadcast_bitmap(pairs.filter(F.col("count") >= min_count).select("pair"), PAIR_BITS)
    edges = docs.mapInArrow(_count_edges(frequent), ", ".join(f"{k} long" for k in [*_KEYS, "count"]))
    flow = edges.repartitionByRange(*_KEYS).sortWithinPartitions(*_KEYS).mapInArrow(_node_flow(min_count), edges.schema)
    flow = saved(flow.groupBy(*_KEYS).agg(F.sum("count").alias("a")).filter(F.col("a") >= min_count)
                 .select(F.filter(F.array(*_KEYS), lambda w: w != 0).alias("gram"), "a"), "flow")

    size = F.size("gram")
    path = flow.filter(size > 2).select(F.explode(F.array(F.slice("gram", 1, size - 1), F.slice("gram", 2, size - 1))).alias("gram"), "a")
    path = path.groupBy("gram").agg(F.max("a").alias("onward"))
    phrases = saved(flow.join(path, "gram", "left").filter(F.expr(f"onward is null or 100 * onward < {absorbed} * a"))
                    .select("gram", "a"), "phrases")

    spelled = phrases.select("gram", "a", F.posexplode("gram").alias("place", "key")).join(words, "key").groupBy("gram", "a").agg(
        F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    spelled = spelled.join(totals, "lang").select("gram", "lang", "n", F.array_join("words.word", " ").alias("phrase"))
    counts = flow.unionByName(words.select(F.array("key").alias("gram"), F.col("count").alias("a")))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "gram", "a", "cut", F.slice("gram", F.lit(1), F.col("cut")).alias("left"), F.slice("gram", F.col("cut") + 1, size).alias("right"))
    cuts = cuts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")
    scored = saved(cuts.select("gram", "a", "cut", "l", "r").join(spelled, "gram").withColumn("thousand", F.lit(1000)).withColumn(
        "score", F.call_function("div", _exact("thousand", "a", "n"), _exact("l", "r")))
        .groupBy("gram", "lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
        .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"), "scored")
    return _ranked(scored, top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
