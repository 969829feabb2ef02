"""Near duplicates, repeated passages and repeated lines against plain versions."""

from collections import Counter

import pyarrow as pa
import pytest

from lotline.llm.line_runs import remove_repeated_lines, repeated_runs
from lotline.llm.near_duplicates import _fingerprints, least_matches, near_duplicates
from lotline.llm.repeated_passages import remove_repeated_passages
from tests.llm.rows import documents, frame, prose

LOWER = {i: i + 32 for i in range(65, 91)}


def spaced(text):
    return (text or "").encode().split()


def plain_groups(rows):
    sets, group = {}, {}
    for i, text in rows:
        words = spaced((text or "").translate(LOWER))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        group[i] = i
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = min(group[i], group[j])
    return {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("block", [512, 2])
def test_near_duplicates_match_all_pairs(spark, block):
    rows = near_duplicates(frame(spark), block=block).collect()
    assert len(rows) == len(documents())
    want = plain_groups([r for r in documents() if r[0] is not None])
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows if r.doc_id is not None} == want
    assert all(r.kept and r.component_id is None for r in rows if r.doc_id is None)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(frame(spark, []).limit(0)).count() == 0


def test_least_matches_keeps_pairs_at_the_threshold():
    assert least_matches(0.75, 1e-5, 128) < 0.65 * 128
    assert least_matches(0.75, 0.5, 128) > least_matches(0.75, 1e-5, 128)


def test_repeated_passages_match_a_scan(spark):
    rows = remove_repeated_passages(frame(spark)).collect()
    assert len(rows) == len(documents())
    seen, want = set(), {}
    for i, text in sorted({r for r in documents() if r[0] is not None}, key=lambda r: r[0]):
        words = spaced(text)
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            gone.update(range(k, k + 20) if window in seen else ())
            seen.add(window)
        want[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows if r.doc_id is not None} == want
    assert all(r.n_removed == 0 and not r.factors for r in rows if r.doc_id is None)
    words = {i: spaced(text) for i, text in documents() if i is not None}
    for r in rows:
        for f in r.factors:  # each is a copy of an earlier place
            assert (f.source_id, f.source_start) < (r.doc_id, f.start) and f.words >= 20
            copy = words[r.doc_id][f.start:f.start + f.words]
            assert len(copy) == f.words and copy == words[f.source_id][f.source_start:f.source_start + f.words]
        assert len({k for f in r.factors for k in range(f.start, f.start + f.words)}) == r.n_removed
    whole = {r.doc_id: [f.words for f in r.factors] for r in rows}
    assert whole[2] == [120] and whole[51] == [9000]


@pytest.mark.parametrize("min_lines", [1, 2, 3, 5])
def test_repeated_lines_match_a_scan(spark, min_lines):
    run = [f"line {w}" for w in prose(3, 6)]
    long, halves = " ".join(prose(4, 50)), [" ".join(prose(i, 25)) for i in (5, 6)]
    rows = [(1, "\n".join(run)), (2, "\n".join(["start", *run[:3], "", *run[3:], "end"])), (3, "\n".join(run[2:5])),
            (4, "again\nagain\nagain\nagain\nagain\nagain"), (5, ""), (6, None), (7, "\n\n"), (8, "end"),
            (10, "\n".join(["a", long, "b", *halves, "c"])), (11, "\n".join(["d", *halves, "e", long, "f"])),
            (12, "\n".join(["g", halves[0], "h"])), (13, "two\nlines"), (14, "two\n\nlines"), (None, run[0])]
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in remove_repeated_lines(frame(spark, rows), min_lines=min_lines).collect()}
    seen, want = Counter(), {None: (run[0], 1, 0)}
    for i, text in rows[:-1]:
        lines = (text or "").split("\n")
        filled = [k for k, x in enumerate(lines) if x.strip(" ")]
        gone = set()
        for n in range(1, min_lines + 1):
            for k in range(len(filled) - n + 1):
                window = tuple(lines[x] for x in filled[k:k + n])
                counts = n == min_lines or n == len(filled) or len(" ".join(window).split()) >= 50
                gone.update(filled[k:k + n] if counts and seen[window] else ())
                seen[window] += 1
        left = "\n".join(x for k, x in enumerate(lines) if k not in gone)
        want[i] = (None if text is None else "" if gone and len(gone) == len(filled) else left, len(filled), len(gone))
    assert got == want


def test_repeated_runs_are_maximal_copies_of_earlier_lines(spark):
    page = [f"line {w}" for w in dict.fromkeys(prose(7, 60))]
    texts = {1: page, 2: ["top", *page, "end"], 3: page[10:40], 4: [*page[5:9], "new", *page[20:27]], 5: ["same"] * 9}
    runs = repeated_runs(frame(spark, [(i, "\n".join(x)) for i, x in texts.items()])).collect()
    for r in runs:
        assert (r.first.id, r.first.at) < (r.id, r.at)
        source = texts[r.first.id][r.first.at:r.first.at + r.run_lines]
        assert texts[r.id][r.at:r.at + r.run_lines] == source and len(source) == r.run_lines >= 3
    found = sorted((r.id, r.at, r.run_lines, r.first.id, r.first.at) for r in runs if r.id < 5)
    assert found == [(2, 1, len(page), 1, 0), (3, 0, 30, 1, 10), (4, 0, 4, 1, 5), (4, 5, 7, 1, 20)]


def test_lines_of_documents_that_share_an_id(spark):
    shared = ["a b", "c d", "e f"]
    rows = [(1, "\n".join(shared))] * 40 + [(2, "\n".join(["x", *shared])), (2, "\n".join([*shared, "y"])), (2, "other\ntext\nlines")]
    got = sorted((r.doc_id, r.text, r.n_removed) for r in remove_repeated_lines(frame(spark, rows)).collect())
    assert got == [(1, "\n".join(shared), 0)] * 40 + [(2, "other\ntext\nlines", 0), (2, "x", 3), (2, "y", 3)]


def test_line_removal_keeps_columns_of_any_name(spark):
    names = ["_id", "_removed", "runs", "at", "first", "_"]
    rows = [(i, "\n".join(["a b", "c d", "e f"]), *names) for i in (1, 2)]
    df = spark.createDataFrame(rows, ["doc_id", "text", *names])
    got = remove_repeated_lines(df).orderBy("doc_id").collect()
    assert [(r.text, r.n_removed, *[r[n] for n in names]) for r in got] == [(rows[0][1], 0, *names), ("", 3, *names)]


def test_signatures_of_unrelated_long_texts_differ():
    texts = pa.array([" ".join(prose(i, 3000)) for i in (1, 2)])
    batch = next(_fingerprints(iter([pa.record_batch({"id": pa.array([1, 2]), "text": texts})])))
    a, b = batch.column("signature").to_pylist()
    assert sum(x == y for x, y in zip(a, b, strict=True)) < 10
