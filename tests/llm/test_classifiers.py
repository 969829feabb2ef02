"""Held-out accuracy of the trained models, the quality rules, and odd rows."""

import random
import re
from collections import Counter

import pytest

from lotline.llm.language import UNKNOWN, fit_language_model, identify_language
from lotline.llm.quality import document_statistics, fit_quality_model, score_quality
from lotline.llm.text_rules import COMMON_WORDS, judge_texts
from tests.llm.rows import documents, frame, prose


def test_language_of_unseen_texts(spark):
    letters = {"aa": "abcdeé", "bb": "vwxyzß"}  # two languages made up for the test
    rng = random.Random(4)
    word = lambda lang: "".join(rng.choice(letters[lang]) for _ in range(rng.randrange(2, 8)))
    rows = [(i, " ".join(word(lang) for _ in range(rng.randrange(2, 40))), lang)
            for i in range(200) for lang in [rng.choice(["aa", "bb"])]]
    rows += [(900, None, "aa"), (901, "12 !", "bb"), (902, "vwxyz", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(df.filter("doc_id % 2 = 0"))
    got = {r.doc_id: r for r in identify_language(df, model, carry=df.columns).collect()}
    assert all(got[i].lang_pred == lang and 0.5 <= got[i].score <= 1 for i, _, lang in rows[:200])
    assert [got[i].lang_pred for i in (900, 901, 902)] == [UNKNOWN, UNKNOWN, "bb"]
    assert got[900].score == 0 and got[901].text == "12 !"
    nothing = fit_language_model(df.limit(0))
    assert {r.lang_pred for r in identify_language(df, nothing).collect()} == {UNKNOWN}


def test_quality_of_unseen_texts(spark):
    good = [(i, " ".join(prose(i, 50)) + ".", 1) for i in range(150)]
    bad = [(i, "!! ".join(prose(i, 3) * 12).upper(), 0) for i in range(150, 300)]  # shouting, made up for the test
    df = spark.createDataFrame(good + bad, "doc_id long, text string, label int")
    statistics = document_statistics(df)
    model = fit_quality_model(statistics.join(df.filter("doc_id % 3 > 0").select("doc_id", "label"), "doc_id"))
    scores = {r.doc_id: r.score for r in score_quality(statistics, model).collect()}
    assert all((scores[i] >= 0.7) == (label == 1) for i, _, label in good + bad if i % 3 == 0)
    odd = score_quality(document_statistics(frame(spark)), model).collect()
    assert len(odd) == len(documents()) and all(0 <= r.score <= 1 for r in odd)
    assert {r.score for r in score_quality(statistics, None).collect()} == {0.5}


def test_rules_count_like_a_scan(spark):
    rows = [r for r in documents() if r[0] is not None] + [
        (70, "a b\nc #d\na b\n\n \na b"), (71, "x y z u v x y z u v w " * 2), (72, "##$$ " * 40 + " ".join(prose(7, 30)))]
    df = frame(spark, rows).withColumnRenamed("seed", "lang")
    got = {r.doc_id: r for r in judge_texts(df).collect()}
    for i, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = Counter(runs)
        repeated = {k + j for k, x in enumerate(runs) if times[x] > 1 for j in range(5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated)), i
        assert got[i].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (got[i].base_failed and got[i].kept)
    assert not got[72].kept and got[20].kept


@pytest.mark.parametrize("language", COMMON_WORDS)
def test_long_texts_without_common_words_are_dropped(spark, language):
    common = COMMON_WORDS[language]
    rows = [(i, " ".join(w for k, x in enumerate(prose(i, 60)) for w in (x, common[(i + k) % 15])), language) for i in range(20)]
    rows += [(90, " ".join(prose(90, 200)), language), (91, " ".join(prose(91, 20)), language)]
    got = {r.doc_id: r.kept for r in judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert got == {i: i != 90 for i, _, _ in rows}
