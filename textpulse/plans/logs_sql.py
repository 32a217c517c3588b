"""DuckDB reference queries for the prediction log jobs."""

from textpulse.plans.common_sql import (
    LINEAR_SCORES_CTE,
    GROUND_TRUTH_CTE,
    LOGGED_PREDICTIONS_CTE,
    features_sql,
    model_ranking_sql,
    tokens_sql,
)

_LABELLED_PREDICTIONS_CTE = f"{LOGGED_PREDICTIONS_CTE}, {GROUND_TRUTH_CTE}, judged AS (SELECT * FROM verdicts JOIN truths USING (post_id))"
_POSTS_CTE = "posts AS (SELECT post_id AS id, post_id, min(original_text) AS text FROM prediction_log GROUP BY post_id)"

LOGGED_MODEL_RANKING = f"WITH {_LABELLED_PREDICTIONS_CTE} {model_ranking_sql('judged')}"

LOGGED_LABEL_METRICS = f"""
WITH {_LABELLED_PREDICTIONS_CTE},
sides AS (SELECT model, prediction, label AS truth, unnest([0, 1]) AS side FROM judged)
SELECT model, side AS label, count(*) FILTER (prediction = side AND truth = side) AS tp,
       count(*) FILTER (prediction = side AND truth <> side) AS fp,
       count(*) FILTER (prediction <> side AND truth = side) AS fn,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM sides GROUP BY model, side
"""

ERROR_WORDS = f"""
WITH {_LABELLED_PREDICTIONS_CTE},
rated AS (SELECT *, avg((prediction <> label)::INT) OVER (PARTITION BY model) AS overall FROM judged)
SELECT model, word, count(*) AS n_posts, count(*) FILTER (prediction <> label) AS n_wrong,
       n_wrong / n_posts AS error_rate, error_rate / nullif(max(overall), 0) AS lift
FROM (SELECT *, unnest(list_distinct({tokens_sql("text")})) AS word FROM rated)
GROUP BY model, word HAVING n_posts >= 5
"""

MODEL_AGREEMENT = f"""
WITH {LOGGED_PREDICTIONS_CTE},
pairs AS (
    SELECT a.model AS model_a, b.model AS model_b, count(*) AS n,
           count(*) FILTER (a.prediction = b.prediction) AS n_agree,
           avg(a.prediction) * avg(b.prediction) + avg(1 - a.prediction) * avg(1 - b.prediction) AS chance
    FROM verdicts AS a JOIN verdicts AS b ON a.post_id = b.post_id AND a.model < b.model
    GROUP BY a.model, b.model
)
SELECT model_a, model_b, n, n_agree, n_agree / n AS agreement, (agreement - chance) / nullif(1 - chance, 0) AS kappa
FROM pairs
"""

MODEL_DIFFERENCE_TEST = f"""
WITH {_LABELLED_PREDICTIONS_CTE},
pairs AS (
    SELECT a.model AS model_a, b.model AS model_b, count(*) AS n,
           count(*) FILTER (a.prediction = a.label AND b.prediction <> b.label) AS only_a,
           count(*) FILTER (a.prediction <> a.label AND b.prediction = b.label) AS only_b
    FROM judged AS a JOIN judged AS b ON a.post_id = b.post_id AND a.model < b.model
    GROUP BY a.model, b.model
),
tails AS (
    SELECT *, 2 * list_sum(list_transform(
        range(least(only_a, only_b) + 1),
        lambda k: exp(lgamma(tosses + 1) - lgamma(k + 1) - lgamma(tosses - k + 1) - tosses * ln(2))
    )) AS both_tails
    FROM (SELECT *, only_a + only_b AS tosses FROM pairs)
)
SELECT model_a, model_b, n, only_a, only_b,
       CASE WHEN both_tails < 1e-300 THEN 0 ELSE least(both_tails, 1) END AS p_value,
       CASE WHEN p_value >= 0.05 THEN NULL WHEN only_a > only_b THEN model_a ELSE model_b END AS better
FROM tails
"""

MAJORITY_VOTE = f"""
WITH {LOGGED_PREDICTIONS_CTE}
SELECT post_id, count(*)::INT AS n_models, sum(prediction)::INT AS n_positive,
       CASE WHEN avg(prediction) = 0.5 THEN max(prediction) FILTER (model = 'logistic')
            ELSE (avg(prediction) > 0.5)::INT END AS vote,
       count(DISTINCT prediction) = 2 AS disputed
FROM verdicts GROUP BY post_id
"""

PREDICTION_LOG_AUDIT = """
WITH batches AS (
    SELECT batch_no, count(DISTINCT post_id) AS n_all,
           unnest((SELECT list(DISTINCT model) FROM prediction_log)) AS model
    FROM prediction_log GROUP BY batch_no
)
SELECT batch_no, model, count(post_id) AS n_rows, count(DISTINCT post_id) AS n_posts, n_all - n_posts AS n_missing,
       n_rows - count(*) FILTER (prediction IN (0, 1)) AS n_invalid,
       n_rows = n_posts AND n_missing = 0 AND n_invalid = 0 AS clean
FROM batches LEFT JOIN prediction_log USING (batch_no, model)
GROUP BY batch_no, model, n_all
"""

REVIEW_SAMPLE = f"""
WITH {LOGGED_PREDICTIONS_CTE}, {_POSTS_CTE},
chosen AS (SELECT *, row_number() OVER (ORDER BY md5('1234:' || post_id))::INT AS sample_no FROM posts)
SELECT sample_no, post_id, text, max(prediction) FILTER (model = 'logistic') AS logistic,
       max(prediction) FILTER (model = 'svc') AS svc, max(prediction) FILTER (model = 'perceptron') AS perceptron,
       max(prediction) FILTER (model = 'random_forest') AS random_forest
FROM chosen LEFT JOIN verdicts USING (post_id)
WHERE sample_no <= 100
GROUP BY sample_no, post_id, text
"""

RESCORE_LOG_UPSERT = f"""
WITH {LOGGED_PREDICTIONS_CTE}, {_POSTS_CTE}, {features_sql("posts")}, {LINEAR_SCORES_CTE}
SELECT post_id, model, coalesce(positive, verdicts.prediction) AS prediction,
       verdicts.prediction AS previous_prediction, positive IS NOT NULL AS rescored
FROM verdicts FULL JOIN (SELECT id AS post_id, 'logistic' AS model, positive FROM sentiments) USING (post_id, model)
"""
