"""Licence notices, benchmark items, archives and packing."""

import os
import random
import re
import time
import zlib

import numpy as np
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotline.llm.contamination import find_contamination, tile
from lotline.llm.licenses import PERMISSIVE, _scan, evaluate_expression, parse_expression, scan_licenses
from lotline.llm.packing import best_fit, pack_documents
from lotline.llm.storage import fresh_folder
from lotline.llm.warc_bundles import read_records, write_archives
from tests.llm.rows import documents, frame, prose


def test_license_expressions():
    check = lambda text: evaluate_expression(parse_expression(text), PERMISSIVE)[0]
    assert check("MIT OR GPL-3.0-only") and not check("MIT AND GPL-3.0-only")
    assert check("(GPL-2.0-only OR Apache-2.0) AND MIT") and not check("GPL-2.0-only OR Apache-2.0 AND LGPL-2.1-only")
    assert not check("GPL-2.0-only WITH Classpath-exception-2.0") and check("MIT or") and not check("") and not check("((")


def test_license_notices(spark):
    rows = [(1, "Released under the MIT License. mit--LICENSE"), (2, "see the permit license"), (3, None),
            (4, "# SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause)\ncode"), (5, "GNU General\nPublic License"), (5, "x")]
    got = sorted(map(tuple, scan_licenses(frame(spark, rows)).collect()), key=str)
    assert got == sorted([
        (1, 7, 2, 3, 5, "mit", "mit", 0.9, True), (2, 4, 0, None, None, "", "", 0.0, None), (3, 0, 0, None, None, "", "", 0.0, None),
        (4, 12, 0, None, None, "", "bsd-3-clause,gpl-2.0-only", 1.0, True), (5, 4, 1, 1, 1, "gpl", "gpl", 0.6, False),
        (5, 1, 0, None, None, "", "", 0.0, None)], key=str)


def test_licence_scans_take_time_in_proportion_to_the_text():
    text = "# SPDX-License-Identifier: MIT or x-{0}\nmit license, released under the mit license {0}\n"
    text = "".join(text.format(i) for i in range(10_000))
    start = time.process_time()
    n_words, n_base, first, last, _, labels, score, _ = _scan(text)
    assert time.process_time() - start < 10
    words = re.findall("[a-z0-9]+", text.lower())
    places = [i for i in range(len(words) - 1) if words[i:i + 2] == ["mit", "license"]]
    assert (n_words, n_base, first, last) == (len(words), len(places), places[0], places[-1])
    assert labels.count(",") == 10_000 and score == 1.0


def test_tiles_are_longest_first_and_do_not_overlap():
    places = [(i, i + 20) for i in range(8)] + [(i + 40, i + 26) for i in range(10)]
    assert tile(places) == [(40, 26, 14), (0, 20, 6)]


def test_benchmark_items_are_found_reordered(spark):
    item = prose(5, 40)
    rows = [*documents(), (80, " ".join(prose(8, 50) + item + prose(9, 50))), (81, ", ".join(item[20:] + item[:20]).upper()),
            (82, " ".join(prose(10, 50) + item[:12])), (83, " ".join(item[::-1]))]
    items = spark.createDataFrame([(7, " ".join(item), 1), (8, "too short", 1), (9, None, 1), (None, " ".join(item), 1)],
                                  "item_id long, text string, place int")
    got = {(r.doc_id, r.item_id): (r.n_tiles, r.coverage) for r in find_contamination(frame(spark, rows), items).collect()}
    assert got == {(80, 7): (1, 1.0), (81, 7): (2, 1.0)}
    assert find_contamination(frame(spark, rows), items.limit(0)).count() == 0


def test_archives_return_what_was_written(spark):
    rows = [(1, "a"), (2, "é" * 700_000), (3, "a"), (4, None), (5, ""), (9, "a"), (6, "b\r\n\r\nWARC/1.1"), (None, "lost")]
    pages = frame(spark, rows).withColumnsRenamed({"doc_id": "page_id", "text": "html", "seed": "url"})
    index = write_archives(pages, fresh_folder(spark, "test"))
    got = {r.id: r for r in read_records(index).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in got.items()} == {
        1: ("revisit", 9, 1), 3: ("revisit", 9, 1), 9: ("response", None, 1), 2: ("response", None, 1_400_000),
        4: ("revisit", 5, 0), 5: ("response", None, 0), 6: ("response", None, 13)}
    assert got[6].payload == b"b\r\n\r\nWARC/1.1" and got[2].payload.decode() == rows[1][1]
    one = read_records(index.filter("id = 6")).collect()
    assert [r.id for r in one] == [6]
    path = index.filter("id = 2").first().archive.removeprefix("file:")
    with open(path, "rb") as file:  # plain readers skip the seek table
        text = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n")


def test_best_fit_keeps_every_capacity():
    rng = random.Random(1)
    lengths = np.array([rng.randrange(1, 2049) for _ in range(3000)])
    for by_norm in (True, False):
        for documents_cap, cost in ((2048, 2048**2), (3, 2048**2), (2048, 1500**2)):
            fit = lengths[lengths.astype(float) ** 2 <= cost]
            sequence, offset = best_fit(fit, np.array([2048, documents_cap, cost], float), by_norm)
            total = np.bincount(sequence, fit)
            assert total.max() <= 2048 and np.bincount(sequence).max() <= documents_cap
            assert np.bincount(sequence, fit.astype(float) ** 2).max() <= cost * (1 + 1e-9)
            if cost == 2048**2 and documents_cap == 2048:
                assert len(total) <= 1.02 * np.ceil(fit.sum() / 2048)


def test_packing_holds_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [*documents(), (90, "it's <|endoftext|> x  y\n\n z"), (91, "漢字 🙂" * 900)]
    got = pack_documents(frame(spark, rows), path).withColumn("end", F.col("offset") + F.col("length")).collect()
    plain = Tokenizer.from_file(path)
    want = []
    for i, text in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)] if len(ids) > 2048 else [0, len(ids)]
        want += [(i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(want, key=str)
    by_sequence = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert by_sequence.get(r.sequence_id, 0) == r.offset and r.end <= 2048
        by_sequence[r.sequence_id] = r.end


def plain_coverage(text, item):
    """Greedy tiling word by word: always the longest match of unused words, the first if several."""
    text, item, covered = list(text), list(item), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while i + n < len(text) and j + n < len(item) and text[i + n] is not None and text[i + n] == item[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < 5:
            return covered
        text[i:i + n], item[j:j + n], covered = [None] * n, [None] * n, covered + n


def test_contamination_matches_plain_tiling(spark):
    rng, stock = random.Random(3), prose(900, 12)
    items = {i: prose(i, 14) + stock + prose(i + 50, 8) for i in range(1, 9)} | {9: ["same"] * 9 + prose(9, 6), 10: stock + stock}
    texts = {i: prose(i + 200, 20) + stock + prose(i + 300, 5) for i in range(20)} | {20: ["same"] * 60, 21: stock * 3, 22: []}
    for i in range(30, 50):  # pieces of items in any order
        words = items[rng.randrange(1, 11)]
        cuts = sorted(rng.sample(range(len(words)), 3))
        pieces = [words[a:b] for a, b in zip([0, *cuts], [*cuts, len(words)], strict=True)]
        texts[i] = sum(rng.sample(pieces, rng.randrange(2, 5)), prose(i, 3))
    want = {(i, k): n for i, t in texts.items() for k, w in items.items() if (n := plain_coverage(t, w)) >= 0.5 * len(w)}
    found = find_contamination(frame(spark, [(i, " ".join(t)) for i, t in texts.items()]),
                               spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.matched_words for r in found.collect()} == want
    assert len(want) > 10


def test_a_long_text_of_one_word_is_tiled_quickly(spark):
    items = spark.createDataFrame([(1, "same " * 300), (2, "same " * 40 + " ".join(prose(1, 30)))], "item_id long, text string")
    start = time.monotonic()
    found = find_contamination(frame(spark, [(1, "same " * 80_000)]), items).collect()
    assert {(r.item_id, r.matched_words) for r in found} == {(1, 300), (2, 40)}
    assert time.monotonic() - start < 60
