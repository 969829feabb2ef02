"""Quality rules on words: counts that must stay in bounds, and distributions that must look like the language's.

A text's characters and words are counted in classes. Texts whose shares are
too far from those of all texts in their language, by Jensen-Shannon distance, are
dropped. Everything is one projection over the texts and a join with one small row
for each language.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.storage import saved

MIN_WORDS = 10
#: Percent of the words that may lie in repeated runs of five.
MAX_REPEATED = 20
RUN_WORDS = 5
#: Character classes of words; letters in lower case and all others make up the last one.
CHARACTER_CLASSES = ["[^A-Z]+", "[^0-9]+", "[^#*$%&|<>]+", "[^!?]+", "[^.,;:]+"]
#: Frequent function words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "are", "as", "with"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "dem"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no"],
}
#: A distribution is judged from so many characters, or words.
MIN_CHARACTERS, MIN_JUDGED_WORDS = 100, 50
#: Clean English, French, German and Spanish texts stay below these. Their word distance is
#: mostly chance, which shrinks with the root of the number of words: the limit is the larger
#: of MAX_WORD_DISTANCE and WORD_CHANCE / sqrt(words).
MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE, WORD_CHANCE = 0.3, 0.22, 2.75


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words in runs of five that stand at several places of the text."""
    def covered(runs: Column) -> Column:
        places = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def count(ordered: Column) -> Column:
            again = F.filter(F.transform(ordered, lambda x, k: F.when(
                (x["h"] == F.get(ordered, k - 1)["h"]) | (x["h"] == F.get(ordered, k + 1)["h"]), x["i"])),
                lambda i: i.isNotNull())
            return _let(F.sort_array(again), lambda at: F.aggregate(F.transform(at, lambda i, k: F.least(
                F.lit(RUN_WORDS), F.coalesce(F.get(at, k + 1) - i, F.lit(RUN_WORDS)))), F.lit(0), lambda a, b: a + b))

        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(_let(places, count))

    starts = F.sequence(F.lit(0), F.size(words) - RUN_WORDS)
    runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(RUN_WORDS)]))
    return F.when(F.size(words) > RUN_WORDS, _let(runs, covered)).otherwise(0)


def _counts(values: Column, of: Column) -> Column:
    """How often each element of ``of`` is among the values."""
    return F.transform(of, lambda w: F.size(F.filter(values, lambda x: x == w)).cast("double"))


def word_statistics(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """Counts of every text: id_col, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    and the class counts ``characters`` and ``common``: each common word of the language and
    all other words (null without word list for the language)."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    language = F.col(language_col).cast("string")
    lists = F.lit(None).cast("array<string>")
    for name, common in COMMON_WORDS.items():
        lists = F.when(language == name, F.array(*map(F.lit, common))).otherwise(lists)
    every = sorted({w for common in COMMON_WORDS.values() for w in common})

    def of_words(w: Column) -> Column:
        lower = F.transform(w, lambda x: F.lower(F.rtrim(x, F.lit(".,;:!?"))))
        return F.struct(
            F.size(w).alias("n_words"), F.array_join(w, "").alias("joined"), _repeated_words(w).alias("n_repeat_words"),
            _let(_let(F.filter(lower, lambda x: x.isin(every)), lambda x: _counts(x, lists)), lambda c: F.concat(
                c, F.array(F.size(w) - _total(c)))).alias("common"))

    def of_characters(joined: Column) -> Column:
        counts = F.array(*[F.length(F.regexp_replace(joined, other, "")).cast("double") for other in CHARACTER_CLASSES])
        return _let(counts, lambda c: F.struct(
            F.length(joined).alias("word_chars"), F.get(c, 2).alias("n_symbols"),
            F.concat(c, F.array(F.length(joined) - F.aggregate(c, F.lit(0.0), lambda a, b: a + b))).alias("characters")))

    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    measured = F.transform(F.array(words), lambda w: _let(of_words(w), lambda m: F.struct(
        m["n_words"].alias("n_words"), m["n_repeat_words"].alias("n_repeat_words"), m["common"].alias("common"),
        _let(m["joined"], of_characters).alias("c"))))
    return df.select(
        F.col(id_col), language.alias("language"), F.element_at(measured, 1).alias("m"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select(id_col, "language", F.col("m.n_words").cast("long").alias("n_words"),
             F.col("m.c.word_chars").cast("long").alias("word_chars"), F.col("m.c.n_symbols").cast("long").alias("n_symbols"),
             "n_dup_lines", F.col("m.n_repeat_words").cast("long").alias("n_repeat_words"),
             F.col("m.c.characters").alias("characters"), F.col("m.common").alias("common"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of counts; null if either has none."""
    def entropy_terms(x: Column) -> Column:
        return F.when(x > 0, x * F.log2(x)).otherwise(0.0)

    shares = lambda x: _let(_total(x), lambda n: F.when(n > 0, F.transform(x, lambda v: v / n)))
    terms = F.zip_with(shares(p), shares(q), lambda a, b: (entropy_terms(a) + entropy_terms(b)) / 2 - entropy_terms((a + b) / 2))
    return F.sqrt(F.greatest(_total(terms), F.lit(0.0)))


def judge_texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """Apply all rules to every text.

    Returns the counts of ``word_statistics``, base_failed (fewer than 10 words, or more
    than 20% of them in repeated runs of five), character_distance and word_distance
    from the texts of the same language, and kept. A distance only counts for texts long
    enough to judge (MIN_CHARACTERS, MIN_JUDGED_WORDS); else it can't drop a text.

    Null texts have no words and fail. Texts without a language are compared with each
    other, and have no word distance. Each row is judged by itself, whatever its id;
    other columns are ignored.
    """
    counted = saved(word_statistics(df, id_col, text_col, language_col), "word-counts")
    sums = lambda c, n: F.array(*[F.coalesce(F.sum(F.get(c, i)), F.lit(0.0)) for i in range(n)])
    references = counted.groupBy("language").agg(
        sums("characters", len(CHARACTER_CLASSES) + 1).alias("all_characters"),
        sums("common", len(COMMON_WORDS["en"]) + 1).alias("all_common"))
    judged = counted.join(references.withColumnRenamed("language", "_language"),
                          F.col("language").eqNullSafe(F.col("_language")), "left").select(
        *[c for c in counted.columns if c not in ("language", "characters", "common")],
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))).alias("base_failed"),
        F.when(F.col("word_chars") >= MIN_CHARACTERS, jensen_shannon(F.col("characters"), F.col("all_characters")))
        .alias("character_distance"),
        F.when(F.col("n_words") >= MIN_JUDGED_WORDS, jensen_shannon(F.col("common"), F.col("all_common"))).alias("word_distance"))
    word_distance = F.coalesce("word_distance", F.lit(0.0))
    return judged.withColumn("kept", ~F.col("base_failed") & (
        F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE) & (
        (word_distance <= MAX_WORD_DISTANCE) | (word_distance * F.sqrt("n_words") <= WORD_CHANCE)))
