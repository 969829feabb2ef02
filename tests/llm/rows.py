"""Documents made up for the tests, with the odd rows that every operator must take."""

import random

VOCABULARY = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ly") for b in ("n", "r", "st", "lk", "m", "ps")]


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(VOCABULARY) + str(rng.randrange(30)) for _ in range(words)]


def documents() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, chains of edits, shared passages, short, empty, null and very long texts."""
    base, passage = prose(1, 120), prose(2, 40)
    rows = [(1, " ".join(base)), (2, " ".join(base)), (3, " ".join(base[:60] + ["new"] + base[60:]))]
    edited = list(base)
    for i in range(10, 18):  # each close to the one before, the last far from the first
        edited[(i * 13) % 120] = f"edit{i}"
        rows.append((i, "\n".join(edited)))
    rows += [(i, " ".join(prose(i, 30) + passage + prose(i + 100, 30))) for i in range(20, 32)]
    rows += [(40, ""), (41, None), (42, " \n\t "), (43, "one two"), (44, "one two"), (45, "ONE two"), (46, "é è ß x")]
    rows += [(50, " ".join(prose(50, 9000))), (51, " ".join(prose(50, 9000)) + " tail"), (52, "same " * 200)]
    return [*rows, rows[0], (None, " ".join(base)), (None, None)]


def frame(spark, rows=None):
    """(doc_id, text) and columns whose names the operators use themselves."""
    rows = documents() if rows is None else rows
    return spark.createDataFrame([(i, t, "x", 7, "y") for i, t in rows],
                                 "doc_id long, text string, id string, band int, seed string").repartition(3)
