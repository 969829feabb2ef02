"""Description text as column expressions: tokens, lemmas, keyword counts, sentiment.

Everything here builds built-in Spark expressions (regex extraction, higher-order
array functions, literal maps), so feature extraction stays inside the JVM and runs
as a narrow, shuffle-free projection over each partition of listings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A token is a maximal run of letters, digits and underscore in any script.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"

# Keyword lists counted by presence among a description's lemmas. "high-end" keeps
# its hyphen, so it can never equal a token and never counts.
LUXURY_WORDS = ["luxury", "premium", "elegant", "stunning", "beautiful", "custom",
                "designer", "gourmet", "exclusive", "high-end"]
CONDITION_WORDS = ["new", "renovated", "updated", "modern", "fresh", "recent",
                   "remodeled", "immaculate"]
AMENITY_WORDS = ["pool", "spa", "garage", "fireplace", "patio", "deck", "garden",
                 "view", "waterfront", "gated"]

# Words that flip and damp the polarity of a word one or two tokens after them.
NEGATIONS = ["not", "no", "never"]
NEGATION_FACTOR = -0.5

# Word resources up to this many entries are inlined into the plan as literals;
# larger ones are looked up with a join instead (see lotline.operators.text_features).
MAX_INLINE_ENTRIES = 10_000


class ResourceTooLarge(ValueError):
    """A word resource has more entries than can be inlined into a plan."""


@dataclass(frozen=True)
class WordResources:
    """Small word tables, inlined as literals so that lookups need no shuffle."""

    stop_words: tuple[str, ...]
    forms: tuple[tuple[str, str], ...]
    polarity: tuple[tuple[str, float], ...]
    intensity: tuple[tuple[str, float], ...]

    @classmethod
    def from_tables(cls, stop_words: DataFrame, word_forms: DataFrame | None = None,
                    lexicon: DataFrame | None = None,
                    limit: int = MAX_INLINE_ENTRIES) -> "WordResources":
        """Collect the tables, each bounded by ``limit`` rows; raises ResourceTooLarge past it."""
        stops = _bounded(stop_words.select("word").where(F.col("word").isNotNull()), limit)
        forms = []
        if word_forms is not None:
            forms = _bounded(word_forms.select("form", "lemma")
                             .where(F.col("form").isNotNull() & F.col("lemma").isNotNull()), limit)
        polarity, intensity = [], []
        if lexicon is not None:
            rows = _bounded(lexicon.select("word", "polarity", "intensity")
                            .where(F.col("word").isNotNull()), limit)
            polarity = [(r[0], float(r[1])) for r in rows if _present(r[1])]
            intensity = [(r[0], float(r[2])) for r in rows if _present(r[2])]
        return cls(
            stop_words=tuple(sorted({r[0] for r in stops})),
            forms=tuple(sorted((r[0], r[1]) for r in forms)),
            polarity=tuple(sorted(polarity)),
            intensity=tuple(sorted(intensity)),
        )


def _present(value) -> bool:
    return value is not None and value == value


def _bounded(df: DataFrame, limit: int) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ResourceTooLarge(f"word resource has more than {limit} rows")
    return [tuple(r) for r in rows]


def _literal_map(pairs) -> Column:
    keys = [F.lit(k) for k, _ in pairs]
    values = [F.lit(v) for _, v in pairs]
    return F.map_from_arrays(F.array(*keys), F.array(*values))


def _lookup(token: Column, pairs, default: Column) -> Column:
    """Value of ``token`` in a literal map, else ``default``.

    Map access scans the keys, so a hashed IN test guards it: tokens that are not
    keys (the common case) skip the scan."""
    if not pairs:
        return default
    keys = [k for k, _ in pairs]
    return F.when(token.isin(keys), _literal_map(pairs)[token]).otherwise(default)


def tokens(text: Column) -> Column:
    """Lower-case word tokens in text order; a null text gives an empty array."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def kept_tokens(toks: Column, stop_words) -> Column:
    """Tokens longer than two characters that are not stop words, in order, repeats kept."""
    stops = list(stop_words)
    if stops:
        return F.filter(toks, lambda t: (F.length(t) > 2) & ~t.isin(stops))
    return F.filter(toks, lambda t: F.length(t) > 2)


def lemmatized(kept: Column, forms) -> Column:
    """Replace each token by its base form where the dictionary has one; others pass."""
    if not forms:
        return kept
    return F.transform(kept, lambda t: _lookup(t, forms, t))


def keyword_count(lemmas: Column, words) -> Column:
    """How many of ``words`` occur at least once among the lemmas."""
    return F.size(F.array_intersect(lemmas, F.array(*[F.lit(w) for w in words])))


def unique_word_count(lemmas: Column) -> Column:
    return F.size(F.array_distinct(lemmas))


def description_length(text: Column) -> Column:
    """Code points of the stored text; null counts as empty."""
    return F.length(F.coalesce(text, F.lit("")))


def exclamation_count(text: Column) -> Column:
    """Occurrences of '!' in the stored text; null gives 0."""
    t = F.coalesce(text, F.lit(""))
    return (F.length(t) - F.length(F.replace(t, F.lit("!"), F.lit("")))).cast("int")


def sentiment_scores(toks: Column, resources: WordResources) -> Column:
    """Score of each polar token of a description, in text order.

    ``toks`` must be a column reference (a projected token array), because the
    scoring lambda reads neighbouring tokens by index. A token with a polarity is
    scaled by the intensity of the token just before it, by -0.5 when one of the
    two tokens before it is a negation, then clipped to [-1, 1].
    """
    if not resources.polarity:
        return F.array().cast("array<double>")
    polar = [w for w, _ in resources.polarity]

    def score(t: Column, i: Column) -> Column:
        prev1 = F.get(toks, i - 1)
        prev2 = F.get(toks, i - 2)
        value = _literal_map(resources.polarity)[t]
        if resources.intensity:
            value = value * F.coalesce(_lookup(prev1, resources.intensity, F.lit(None)), F.lit(1.0))
        negated = prev1.isin(NEGATIONS) | prev2.isin(NEGATIONS)
        value = value * F.when(negated, F.lit(NEGATION_FACTOR)).otherwise(F.lit(1.0))
        return F.when(t.isin(polar), F.least(F.greatest(value, F.lit(-1.0)), F.lit(1.0)))

    return F.filter(F.transform(toks, score), lambda s: s.isNotNull())


def mean_score(scores: Column) -> Column:
    """Mean of a score array (a column reference); 0 when it is empty."""
    total = F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + s)
    return F.when(F.size(scores) > 0, total / F.size(scores)).otherwise(F.lit(0.0))


@dataclass(frozen=True)
class WordTables:
    """Word resources kept as tables, for dictionaries too large to inline."""

    stop_words: DataFrame
    word_forms: DataFrame | None
    lexicon: DataFrame | None


def load_resources(stop_words: DataFrame, word_forms: DataFrame | None = None,
                   lexicon: DataFrame | None = None, limit: int = MAX_INLINE_ENTRIES):
    """Inline resources when every table is within ``limit`` rows, else the tables."""
    try:
        return WordResources.from_tables(stop_words, word_forms, lexicon, limit)
    except ResourceTooLarge:
        return WordTables(stop_words, word_forms, lexicon)
