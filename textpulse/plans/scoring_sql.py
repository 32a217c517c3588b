"""DuckDB reference queries for the scoring jobs."""

from textpulse.plans.common_sql import (
    FEED_CTE,
    FOREST_SCORES_CTE,
    LABELLED_CTE,
    LINEAR_SCORES_CTE,
    PERCEPTRON_SCORES_CTE,
    TOPIC_WORDS_CTE,
    GROUND_TRUTH_CTE,
    UNLABELLED_CTE,
    features_sql,
)

SCORE_LINEAR_MODELS = f"""
WITH {UNLABELLED_CTE}, {features_sql("unlabelled")}, {LINEAR_SCORES_CTE}
SELECT id AS item_id, model, margin, CASE WHEN model = 'logistic' THEN 1 / (1 + exp(-margin)) END AS probability,
       (margin > 0)::INT AS prediction
FROM margins
"""

SCORE_PERCEPTRON = f"""
WITH {UNLABELLED_CTE}, {features_sql("unlabelled")}, {PERCEPTRON_SCORES_CTE}
SELECT id AS item_id, probability, (probability > 0.5)::INT AS prediction FROM perceptron
"""

SCORE_RANDOM_FOREST = f"""
WITH RECURSIVE {UNLABELLED_CTE}, {features_sql("unlabelled")}, {FOREST_SCORES_CTE}
SELECT id AS item_id, probability, (probability > 0.5)::INT AS prediction FROM forest
"""

# Compute AUC with the Mann-Whitney rank-sum formula, assigning tied scores their average rank.
SCORE_ROC_AUC = f"""
WITH {LABELLED_CTE}, {features_sql("labelled")}, {LINEAR_SCORES_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model ORDER BY score)
              + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS place
    FROM (SELECT model, label, round(margin, 9) AS score FROM margins JOIN labelled USING (id))
)
SELECT model, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (sum(place * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS score_auc,
       (avg((score > 0)::INT) FILTER (label = 1) + avg((score <= 0)::INT) FILTER (label = 0)) / 2 AS hard_auc
FROM (SELECT unnest(['logistic', 'svc']) AS model) LEFT JOIN ranked USING (model)
GROUP BY model
"""

THRESHOLD_SWEEP = f"""
WITH {GROUND_TRUTH_CTE}, {features_sql("truths")}, {LINEAR_SCORES_CTE},
decisions AS (
    SELECT threshold_pct, label, 1 / (1 + exp(-margin)) > threshold_pct / 100 AS positive
    FROM (SELECT *, unnest(range(1, 100))::INT AS threshold_pct FROM margins WHERE model = 'logistic')
    JOIN truths USING (id)
)
SELECT threshold_pct, count(*) FILTER (positive AND label = 1) AS tp, count(*) FILTER (positive AND label = 0) AS fp,
       count(*) FILTER (NOT positive AND label = 1) AS fn, count(*) FILTER (NOT positive AND label = 0) AS tn,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       (tp + tn) / greatest(count(label), 1) AS accuracy
FROM (SELECT unnest(range(1, 100))::INT AS threshold_pct) LEFT JOIN decisions USING (threshold_pct)
GROUP BY threshold_pct
"""

TOPIC_SENTIMENT = f"""
WITH {TOPIC_WORDS_CTE}, {features_sql("feed")}, {LINEAR_SCORES_CTE}
SELECT word, count(*) AS n_rows, sum(positive)::BIGINT AS n_positive, avg(positive) AS positive_share
FROM (SELECT DISTINCT id, word FROM topic_words) JOIN sentiments USING (id)
GROUP BY word HAVING n_rows >= 5
"""

MENTION_SENTIMENT = f"""
WITH {FEED_CTE}, {features_sql("feed")}, {LINEAR_SCORES_CTE},
mentions AS (
    SELECT DISTINCT id, author_id, lower(unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1))) AS handle FROM feed
)
SELECT handle, count(*) AS n_rows, count(DISTINCT author_id) AS n_authors, sum(positive)::BIGINT AS n_positive
FROM mentions JOIN sentiments USING (id)
GROUP BY handle
"""

AUTHOR_SENTIMENT = f"""
WITH {FEED_CTE},
posts AS (SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
{features_sql("posts")}, {LINEAR_SCORES_CTE},
timelines AS (
    SELECT author_id, positive, lag(positive) OVER (PARTITION BY author_id ORDER BY received_at, post_id) AS previous
    FROM posts JOIN sentiments USING (id) WHERE author_id IS NOT NULL
)
SELECT author_id, count(*) AS n_posts, sum(positive)::BIGINT AS n_positive,
       count(*) / sum(count(*)) OVER () AS feed_share, count(*) FILTER (positive <> previous) AS n_changes
FROM timelines GROUP BY author_id
"""

EXPLAIN_PREDICTIONS = f"""
WITH {FEED_CTE},
posts AS (SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
{features_sql("posts")},
unit AS (SELECT bias, weights FROM saved_layers WHERE model = 'logistic'),
terms AS (
    SELECT post_id, word, n, bias,
           coalesce(n * list_dot_product(vector::DOUBLE[], weights) / nullif(sqrt(list_dot_product(sums, sums)), 0), 0)
               AS contribution
    FROM (SELECT id, word, count(*)::INT AS n FROM (SELECT id, unnest(tokens) AS word FROM tokenized) GROUP BY id, word)
    JOIN saved_word_vectors USING (word) JOIN summed USING (id) JOIN posts USING (id), unit
)
SELECT post_id, word, n, contribution, bias + sum(contribution) OVER (PARTITION BY post_id) AS margin,
       (margin > 0)::INT AS prediction
FROM terms
"""
