"""Reference SQL (DuckDB dialect) for the review-text jobs.

Tokenising is spelled out with DuckDB's list and regex functions, one row per token
position, so the tests can compare the Spark expressions with an independent statement.
Training rows are those with ReviewID not divisible by five, as in the named text jobs.
"""

from __future__ import annotations

_WS = r"[\t\n\x0B\f\r \x{85}\p{Z}]"

TOKENS_CTE = f"""
stops AS (SELECT DISTINCT lower(regexp_replace(word, '^{_WS}+|{_WS}+$', '', 'g')) AS word FROM stop_words),
pieces AS (
  SELECT ReviewID, unnest(regexp_split_to_array(lower(ReviewText), '{_WS}+')) AS piece,
         generate_subscripts(regexp_split_to_array(lower(ReviewText), '{_WS}+'), 1) AS pos
  FROM review_dim WHERE ReviewText IS NOT NULL),
cores AS (
  SELECT ReviewID, pos,
         regexp_replace(regexp_replace(piece, '^[^\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+$', '', 'g'),
                        '(n''t|''s|''re|''ve|''ll|''d|''m)$', '') AS token
  FROM pieces),
kept AS (
  SELECT c.ReviewID, c.pos, COALESCE(l.lemma, c.token) AS term
  FROM cores c LEFT JOIN lemma_forms l ON c.token = l.form
  WHERE regexp_full_match(c.token, '[\\p{{L}}\\p{{N}}]+') AND c.token NOT IN (SELECT word FROM stops)),
processed AS (
  SELECT r.ReviewID, r.Sentiment,
         CASE WHEN r.ReviewText IS NULL THEN NULL
              ELSE COALESCE((SELECT string_agg(term, ' ' ORDER BY pos) FROM kept k WHERE k.ReviewID = r.ReviewID), '')
         END AS processed_text
  FROM review_dim r),
terms AS (
  SELECT p.ReviewID, p.Sentiment, k.term, k.pos FROM processed p JOIN kept k ON p.ReviewID = k.ReviewID
  WHERE length(k.term) >= 2)
"""

REVIEW_TOKENS_SQL = f"WITH {TOKENS_CTE} SELECT ReviewID, processed_text FROM processed"

_VOCABULARY = """
vocab AS (
  SELECT term, COUNT(*) AS term_count, COUNT(DISTINCT ReviewID) AS doc_count
  FROM terms WHERE ReviewID % 5 <> 0 GROUP BY term
  ORDER BY term_count DESC, term ASC LIMIT 5000),
n AS (SELECT COUNT(*) AS n FROM review_dim WHERE ReviewID % 5 <> 0)
"""

REVIEW_VOCABULARY_SQL = (
    f"WITH {TOKENS_CTE}, {_VOCABULARY} "
    "SELECT term, term_count, doc_count, ln((1 + n) / (1 + doc_count)) + 1 AS idf FROM vocab, n"
)

REVIEW_TFIDF_VECTORS_SQL = f"""
WITH {TOKENS_CTE}, {_VOCABULARY},
idf AS (SELECT term, ln((1 + n) / (1 + doc_count)) + 1 AS idf FROM vocab, n),
raw AS (SELECT t.ReviewID, t.term, COUNT(*) * any_value(i.idf) AS raw
        FROM terms t JOIN idf i ON t.term = i.term GROUP BY t.ReviewID, t.term)
SELECT ReviewID, term, raw / sqrt(SUM(raw * raw) OVER (PARTITION BY ReviewID)) AS weight FROM raw
"""

TOP_TERMS_BY_SENTIMENT_SQL = f"""
WITH {TOKENS_CTE},
c AS (SELECT Sentiment, term, COUNT(*) AS occurrences FROM terms GROUP BY Sentiment, term),
r AS (SELECT *, row_number() OVER (PARTITION BY Sentiment ORDER BY occurrences DESC, term ASC) AS rank FROM c)
SELECT Sentiment, CAST(rank AS INTEGER) AS rank, term, occurrences FROM r WHERE rank <= 20
"""

COMMENT_NOUN_LEMMAS_SQL = f"""
WITH stops AS (SELECT DISTINCT lower(regexp_replace(word, '^{_WS}+|{_WS}+$', '', 'g')) AS word FROM stop_words),
pieces AS (SELECT unnest(regexp_split_to_array(lower(CommentText), '{_WS}+')) AS piece FROM review_comments WHERE CommentText IS NOT NULL),
cores AS (SELECT regexp_replace(regexp_replace(piece, '^[^\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+$', '', 'g'), '(n''t|''s|''re|''ve|''ll|''d|''m)$', '') AS token FROM pieces),
words AS (SELECT token, COUNT(*) AS occurrences FROM cores WHERE regexp_full_match(token, '[\\p{{L}}\\p{{N}}]+') AND token NOT IN (SELECT word FROM stops) GROUP BY token),
endings AS (SELECT * FROM (VALUES ('', ''), ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'), ('shes', 'sh'), ('men', 'man'), ('ies', 'y')) e(plural, one)),
found AS (SELECT token, left(token, length(token) - length(plural)) || one AS noun FROM words, endings WHERE suffix(token, plural)),
best AS (SELECT token, arg_min(noun, (length(noun), noun <> token)) AS noun FROM found WHERE noun IN (SELECT noun FROM noun_lexicon) GROUP BY token)
SELECT w.token, COALESCE(l.lemma, b.noun, w.token) AS lemma, occurrences
FROM words w LEFT JOIN lemma_forms l ON w.token = l.form LEFT JOIN best b ON w.token = b.token
"""
