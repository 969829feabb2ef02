"""Collocations, vector search and conversation trees against plain versions."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotline.llm.collocations import mine_collocations
from lotline.llm.conversation_tree import conversation_tree
from lotline.llm.vector_search import top_inner_products
from tests.llm.rows import documents, frame, prose

LOWER = {i: i + 32 for i in range(65, 91)}


def plain_collocations(rows, min_count, absorbed, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        n = sum(a for g, a in f.items() if len(g) == 1)
        frequent = {g: a for g, a in f.items() if len(g) > 1 and a >= min_count}
        inside = {h[i:i + k] for h, a in frequent.items() for k in range(2, len(h)) for i in range(len(h) - k + 1)
                  if 100 * a >= absorbed * f[h[i:i + k]]}
        scored = []
        for g in frequent.keys() - inside:
            score, k = min((1000 * f[g] * n // (f[g[:k]] * f[g[k:]]), k) for k in range(1, len(g)))
            scored.append((-score, -f[g], " ".join(g).encode(), f[g[:k]], f[g[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n, -score


@pytest.mark.parametrize("settings", [(2, 100, 2000), (3, 60, 2000), (2, 100, 7)])
def test_collocations_match_counts_of_all_phrases(spark, settings):
    rng = random.Random(2)
    loose = [" ".join(rng.choice("a b c É d. e, F\n \t g h".split(" ")) for _ in range(300)) for _ in range(6)]
    rows = [(("aa", "bb", None, "und")[i % 4], t) for i, t in enumerate([*loose, *[t for _, t in documents()], "x " * 400, "...", "Ab ab\x0bAB ab"])]
    df = spark.createDataFrame([(*r, "w", 1) for r in rows], "lang string, text string, word string, a int").repartition(3)
    got = mine_collocations(df, "lang", "text", *settings)
    assert sorted(map(tuple, got.collect())) == sorted(plain_collocations(rows, *settings))


def test_collocations_of_nothing(spark):
    assert mine_collocations(frame(spark, []).limit(0), "id").count() == 0
    assert mine_collocations(frame(spark, [(1, None), (2, " .\n")]), "id", min_count=1).count() == 0


@pytest.mark.parametrize("width", [1, 16, 50])
def test_search_matches_all_scores(spark, width):
    rng = np.random.default_rng(width)
    rows = {i: rng.normal(size=width).tolist() for i in range(300)}
    rows |= {i: rows[7] for i in range(300, 340)} | {400: [0.0] * width, 401: rows[3][: width // 2], 402: []}
    odd = [(403, None), (404, [math.nan] * width), (405, [math.inf]), (406, [None, 1.0]), (None, rows[1]), (5, rows[5])]
    df = spark.createDataFrame([(i, v, 1, 2) for i, v in [*rows.items(), *odd]],
                               "vec_id long, embedding array<double>, cell int, rank int").repartition(3)
    got = top_inner_products(df, F.col("vec_id") % 20 == 0, k=9).collect()
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows.items()}
    want = []
    for q in range(0, 401, 20):
        if q in whole:
            scores = sorted((-sum(x * y for x, y in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:9], 1)]
    assert sorted(map(tuple, got)) == want


def test_search_among_few_vectors(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_inner_products(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 64 * 128)]
    assert top_inner_products(df.filter("vec_id = 0"), F.lit(True)).count() == 0
    assert top_inner_products(df.limit(0), F.lit(True)).count() == 0


def plain_tree(talks):
    members, children = defaultdict(list), defaultdict(set)
    for i, turns in sorted(talks.items()):
        for n in range(len(turns) + 1):
            members[turns[:n]].append(i)
            if n:
                children[turns[:n - 1]].add(turns[:n])
    leaves, saved = Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    for node, ids in members.items():
        ends = ",".join(str(i) for i in ids if talks[i] == node)
        yield (ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]), leaves[node],
               saved[node], hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("block", [1, 3, 4])
def test_tree_matches_all_beginnings(spark, block):
    rng = random.Random(block)  # chat turns made up for the test
    talks = {i: tuple((rng.choice(["user", "bot"]), rng.choice(["ja", "né", ""])) for _ in range(rng.randrange(7))) for i in range(80)}
    talks |= {i: (("user", "same"),) * 9 for i in range(100, 130)} | {200: tuple(("bot", w) for w in prose(1, 400))}
    talks |= {201: talks[200][:300], 202: talks[200] + (("", ""),)}
    rows = [(i, n or None, r or None, t or None, b"x") for i, turns in talks.items() for n, (r, t) in enumerate(turns)]
    df = spark.createDataFrame([*rows, (None, 1, "user", "lost", b"x")], "conv_id long, turn long, role string, text string, node binary")
    ids = spark.createDataFrame([(i,) for i in [*talks, None]], "conv_id long")
    got = conversation_tree(df.repartition(3), ids, block=block).collect()
    key = lambda r: (r[0], r[1])
    assert sorted(map(tuple, got), key=key) == sorted(plain_tree(talks), key=key)
    assert conversation_tree(df.limit(0)).count() == 0


def test_turns_that_share_a_number_have_a_fixed_order(spark):
    rows = [(1, 1, "b", "x"), (1, 1, "a", "y"), (2, 1, "a", "y"), (2, 2, "b", "x"), (2, 2, "b", "x")]
    got = conversation_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.depth, r.n_convs) for r in got) == [(0, 2), (1, 2), (2, 2), (3, 1)]


def test_conversations_put_together_from_parts_stay_whole(spark):
    # chat turns made up for the test: two short ones, then long ones, so that Spark merges the partitions of each part differently
    long = lambda i, n: hashlib.sha512(f"{i % 7} {n} {i * (n > 4)}".encode()).hexdigest() * 2
    talks = {i: tuple(("user", "hi" if n < 2 else long(i, n)) for n in range(9)) for i in range(300)}
    rows = spark.createDataFrame([(i, n, *turn) for i, turns in talks.items() for n, turn in enumerate(turns)],
                                 "conv_id long, turn long, role string, text string")
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn"))
    first, rest = rows.filter("turn < 2").withColumn("turn", place), rows.filter("turn >= 2").withColumn("turn", place + 2)
    smallest = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(smallest)
    spark.conf.set(smallest, "4KB")
    try:
        got = conversation_tree(first.union(rest)).collect()
    finally:
        spark.conf.set(smallest, before)
    key = lambda r: (r[0], r[1])
    assert sorted(map(tuple, got), key=key) == sorted(plain_tree(talks), key=key)
