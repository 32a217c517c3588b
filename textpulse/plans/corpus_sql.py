"""DuckDB reference queries for the corpus jobs."""

from textpulse.plans.common_sql import (
    LABELLED_CTE,
    strip_entities_then_mentions_sql,
    features_sql,
    strip_mentions_then_entities_sql,
    parse_number_sql,
    raw_tokens_sql,
    tokens_sql,
)

_CORPUS_CTE = """corpus AS (
    SELECT 'train' AS source, item_id, sentiment_text AS text FROM train_posts
    UNION ALL SELECT 'test', item_id, sentiment_text FROM test_posts
)"""

REGEX_CLEANER = f"""
SELECT item_id, sentiment_text AS original_text, {strip_mentions_then_entities_sql("sentiment_text")} AS mentions_first,
       {strip_entities_then_mentions_sql("sentiment_text")} AS entities_first
FROM train_posts
"""

TOKENIZE_POSTS = f"""
SELECT item_id, tokens, list_filter(tokens, lambda token: NOT list_contains(stop_list, token)) AS content_tokens
FROM (
    SELECT item_id, {tokens_sql("sentiment_text")} AS tokens, (SELECT list(word) FROM stop_words) AS stop_list
    FROM train_posts
)
"""

CORPUS_WORD_COUNTS = f"""
WITH {_CORPUS_CTE}
SELECT word, count(*) FILTER (source = 'train') AS n_train, count(*) FILTER (source = 'test') AS n_test,
       count(DISTINCT (source, item_id)) AS n_texts, count(*) >= 5 AS learnable
FROM (SELECT source, item_id, unnest({tokens_sql("text")}) AS word FROM corpus)
GROUP BY word
"""

LABEL_CENSUS = f"""
SELECT label, count(*) AS n_texts, count(*) / sum(count(*)) OVER () AS share,
       coalesce(label IN (0, 1), false) AS usable, count(label) OVER () AS n_classes
FROM (SELECT {parse_number_sql("sentiment")} AS label FROM train_posts)
GROUP BY label
"""

TRAIN_VALIDATION_SPLIT = f"""
WITH {LABELLED_CTE}
SELECT item_id, label, CASE WHEN bucket < 8000 THEN 'train' ELSE 'validation' END AS split,
       CASE WHEN bucket < 8000 THEN (bucket % 5)::INT END AS fold
FROM labelled
"""

WORD_POLARITY = f"""
WITH {LABELLED_CTE}
SELECT word, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       ((n_positive + 1) / (SELECT count(*) + 2 FROM labelled WHERE label = 1))
       / ((n_negative + 1) / (SELECT count(*) + 2 FROM labelled WHERE label = 0)) AS ratio
FROM (SELECT label, unnest(list_distinct({tokens_sql("text")})) AS word FROM labelled)
GROUP BY word HAVING count(*) >= 5
"""

SEQUENCE_LENGTH_PERCENTILES = f"""
WITH {_CORPUS_CTE},
lengths AS (
    SELECT source, len({raw_tokens_sql("text")})::INT AS length
    FROM (SELECT source, text FROM corpus UNION ALL SELECT 'stream', text FROM stream_posts)
),
sources AS (
    SELECT source, list(length ORDER BY length) AS sorted, count(*) AS n_rows,
           count(*) FILTER (length > 500) AS n_over_500, unnest([100, 250, 500, 750, 900, 990, 999]) AS per_mille
    FROM lengths GROUP BY source
)
SELECT source, per_mille, sorted[(per_mille * n_rows + 999) // 1000] AS length_estimate, n_rows, n_over_500
FROM sources
"""

POST_FEATURES = f"""
WITH posts AS (SELECT item_id AS id, sentiment_text AS text FROM train_posts), {features_sql("posts")}
SELECT id AS item_id, n_tokens, n_known, embedding, features FROM featurized
"""

NEAREST_WORDS = """
WITH words AS MATERIALIZED (
    SELECT word, vector::DOUBLE[128] AS vector FROM saved_word_vectors
    WHERE list_max(vector) > 0 OR list_min(vector) < 0
),
closest AS (
    SELECT one.word,
           min({distance: -array_cosine_similarity(one.vector, other.vector), neighbour: other.word}, 5) AS best
    FROM words AS one JOIN words AS other ON one.word <> other.word
    GROUP BY one.word
)
SELECT word, rank, best[rank].neighbour AS neighbour, -best[rank].distance AS cosine
FROM (SELECT *, unnest(range(1, len(best) + 1))::INT AS rank FROM closest)
"""
