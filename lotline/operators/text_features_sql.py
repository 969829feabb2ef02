"""DuckDB statements of the description features, used to test the Spark operators.

They state the same results a second way: tokens are unnested with their positions
and joined to the word tables, instead of being looked up inside arrays.
"""

# Lemmas of every listing row: tokens, stop words and short tokens dropped, base forms looked up.
LISTING_LEMMAS_SQL = r"""
src AS (
  SELECT row_number() OVER () AS rid, * FROM listings
), tok AS (
  SELECT rid, regexp_extract_all(lower(coalesce(description, '')), '[\p{L}\p{N}_]+') AS toks FROM src
), pos AS (
  SELECT rid, unnest(toks) AS tok, unnest(range(1, len(toks) + 1)) AS i FROM tok
), lem AS (
  SELECT p.rid, list(coalesce(f.lemma, p.tok) ORDER BY p.i) AS lemmas
  FROM pos p LEFT JOIN word_forms f ON f.form = p.tok
  WHERE length(p.tok) > 2 AND p.tok NOT IN (SELECT word FROM stop_words)
  GROUP BY p.rid
), with_lemmas AS (
  SELECT s.*, coalesce(l.lemmas, []::VARCHAR[]) AS lemmas FROM src s LEFT JOIN lem l USING (rid)
)"""

# Lexicon sentiment of every listing row.
LISTING_SENTIMENT_SQL = r"""
sent_pos AS (
  SELECT p.rid, p.i, p.tok,
         lag(p.tok, 1) OVER (PARTITION BY p.rid ORDER BY p.i) AS prev1,
         lag(p.tok, 2) OVER (PARTITION BY p.rid ORDER BY p.i) AS prev2
  FROM pos p
), sent_scored AS (
  SELECT s.rid,
         greatest(-1.0, least(1.0, lx.polarity
           * coalesce(CASE WHEN NOT isnan(li.intensity) THEN li.intensity END, 1.0)
           * CASE WHEN s.prev1 IN ('not', 'no', 'never') OR s.prev2 IN ('not', 'no', 'never')
                  THEN -0.5 ELSE 1.0 END)) AS score
  FROM sent_pos s
  JOIN sentiment_lexicon lx ON lx.word = s.tok AND lx.polarity IS NOT NULL AND NOT isnan(lx.polarity)
  LEFT JOIN sentiment_lexicon li ON li.word = s.prev1
), sent AS (
  SELECT rid, avg(score) AS sentiment FROM sent_scored GROUP BY rid
)"""

# All seven features per listing row, next to the listing's own columns.
LISTING_TEXT_FEATURES_SQL = r"""
feat AS (
  SELECT w.*,
         CAST(length(coalesce(w.description, '')) AS INTEGER) AS description_length,
         coalesce(se.sentiment, 0.0) AS sentiment,
         CAST(len(list_intersect(w.lemmas, ['luxury', 'premium', 'elegant', 'stunning', 'beautiful',
              'custom', 'designer', 'gourmet', 'exclusive', 'high-end'])) AS INTEGER) AS luxury_keyword_count,
         CAST(len(list_intersect(w.lemmas, ['new', 'renovated', 'updated', 'modern', 'fresh', 'recent',
              'remodeled', 'immaculate'])) AS INTEGER) AS condition_keyword_count,
         CAST(len(list_intersect(w.lemmas, ['pool', 'spa', 'garage', 'fireplace', 'patio', 'deck',
              'garden', 'view', 'waterfront', 'gated'])) AS INTEGER) AS amenity_keyword_count,
         CAST(len(list_distinct(w.lemmas)) AS INTEGER) AS unique_word_count,
         CAST(length(coalesce(w.description, '')) - length(replace(coalesce(w.description, ''), '!', ''))
              AS INTEGER) AS exclamation_count,
         CASE w.priceRange WHEN '0-250000' THEN 1 WHEN '250000-350000' THEN 2
              WHEN '350000-450000' THEN 3 WHEN '450000-650000' THEN 4 WHEN '650000+' THEN 5 END
              AS price_numeric
  FROM with_lemmas w LEFT JOIN sent se USING (rid)
)"""

_FEATURE_CTES = "WITH " + LISTING_LEMMAS_SQL + "," + LISTING_SENTIMENT_SQL + "," + LISTING_TEXT_FEATURES_SQL

TEXT_FEATURES_SQL = _FEATURE_CTES + r"""
SELECT uid, description_length, sentiment, luxury_keyword_count, condition_keyword_count,
       amenity_keyword_count, unique_word_count, exclamation_count
FROM feat"""

WORDING_BY_PRICE_RANGE_SQL = _FEATURE_CTES + r"""
SELECT priceRange AS price_range, count(*) AS listings,
       avg(luxury_keyword_count) AS mean_luxury_keyword_count,
       avg(condition_keyword_count) AS mean_condition_keyword_count,
       avg(amenity_keyword_count) AS mean_amenity_keyword_count,
       avg(description_length) AS mean_description_length,
       avg(unique_word_count) AS mean_unique_word_count,
       avg(exclamation_count) AS mean_exclamation_count
FROM feat
WHERE priceRange IN ('0-250000', '250000-350000', '350000-450000', '450000-650000', '650000+')
GROUP BY priceRange"""

CLASS_FEATURE_MEANS_SQL = _FEATURE_CTES + r"""
SELECT priceRange AS price_range,
       avg(description_length) AS mean_description_length, avg(sentiment) AS mean_sentiment,
       avg(luxury_keyword_count) AS mean_luxury_keyword_count,
       avg(condition_keyword_count) AS mean_condition_keyword_count,
       avg(amenity_keyword_count) AS mean_amenity_keyword_count,
       avg(unique_word_count) AS mean_unique_word_count,
       avg(exclamation_count) AS mean_exclamation_count
FROM feat WHERE priceRange IS NOT NULL GROUP BY priceRange"""

# Pearson's r of every word's presence with the price band.
WORD_PRICE_CORRELATION_SQL = _FEATURE_CTES + r"""
, coded AS (
  SELECT rid, price_numeric, list_distinct(lemmas) AS words FROM feat WHERE price_numeric IS NOT NULL
), vocabulary AS (
  SELECT DISTINCT unnest(words) AS word FROM coded
)
SELECT word, count(*) FILTER (list_contains(words, word)) AS listings,
       avg(price_numeric) FILTER (list_contains(words, word)) AS mean_price,
       round(corr(price_numeric, CAST(list_contains(words, word) AS INTEGER)), 6) + 0.0 AS correlation
FROM vocabulary, coded GROUP BY word
HAVING count(*) FILTER (list_contains(words, word)) < count(*) AND var_pop(price_numeric) > 0"""

_CORRELATION_ROWS = r"""
, long_form AS (
  UNPIVOT (SELECT price_numeric, CAST(description_length AS DOUBLE) AS description_length,
                  sentiment, CAST(luxury_keyword_count AS DOUBLE) AS luxury_keyword_count,
                  CAST(condition_keyword_count AS DOUBLE) AS condition_keyword_count,
                  CAST(amenity_keyword_count AS DOUBLE) AS amenity_keyword_count,
                  CAST(unique_word_count AS DOUBLE) AS unique_word_count,
                  CAST(exclamation_count AS DOUBLE) AS exclamation_count FROM feat)
  ON description_length, sentiment, luxury_keyword_count, condition_keyword_count,
     amenity_keyword_count, unique_word_count, exclamation_count
  INTO NAME feature VALUE x
), r AS (
  SELECT feature, corr(price_numeric, x) AS correlation
  FROM long_form WHERE price_numeric IS NOT NULL AND x IS NOT NULL GROUP BY feature
)"""

FEATURE_CORRELATION_SQL = _FEATURE_CTES + _CORRELATION_ROWS + r"""
SELECT feature, correlation FROM r WHERE correlation IS NOT NULL AND NOT isnan(correlation)"""
