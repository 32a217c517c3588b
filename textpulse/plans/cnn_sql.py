"""DuckDB reference queries for the CNN classifier jobs."""

from textpulse.plans.common_sql import (
    LABELLED_CTE,
    GROUND_TRUTH_CTE,
    UNLABELLED_CTE,
    WORD_VECTORS_CTE,
    layer_sql,
    model_ranking_sql,
    predictions_sql,
    raw_tokens_sql,
)

_VOCABULARY_CTE = f"""vocabulary AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, word) - 10)::INT AS word_id, word, count(*) AS n
    FROM (SELECT unnest({raw_tokens_sql("sentiment_text")}) AS word FROM train_posts)
    GROUP BY word QUALIFY word_id BETWEEN 1 AND 4990
)"""

_VECTORS_CTE = f"""{_VOCABULARY_CTE}, {WORD_VECTORS_CTE},
    vectors AS (SELECT word_id, word, vector FROM vocabulary JOIN word_vectors USING (word))"""


def _sequences_sql(posts_table: str) -> str:
    """Build CTEs ending in ``sequences``, with each post's last 500 ids as ``kept`` and zero-padded as ``word_ids``."""
    return f"""encoded AS (
        SELECT id, list(word_id ORDER BY place) AS ids
        FROM (
            SELECT id, unnest(tokens) AS word, unnest(range(len(tokens))) AS place
            FROM (SELECT id, {raw_tokens_sql("text")} AS tokens FROM {posts_table})
        ) JOIN vocabulary USING (word)
        GROUP BY id
    ),
    sequences AS (
        SELECT *, coalesce(len(ids), 0)::INT AS n_ids, coalesce(ids[greatest(len(ids) - 499, 1):], []) AS kept,
               list_resize(kept, 500, 0) AS word_ids
        FROM {posts_table} LEFT JOIN encoded USING (id)
    )"""


SEQUENCE_VOCABULARY = f"WITH {_VOCABULARY_CTE} SELECT * FROM vocabulary"

VOCABULARY_VECTORS = f"WITH {_VECTORS_CTE} SELECT * FROM vectors"

SEQUENCE_DATASET = f"""
WITH {_VOCABULARY_CTE}, {LABELLED_CTE}, {_sequences_sql("labelled")}
SELECT item_id, label, CASE WHEN bucket < 8000 THEN 'train' ELSE 'validation' END AS split, n_ids, word_ids
FROM sequences
"""

EMBED_SEQUENCES = f"""
WITH {_VECTORS_CTE}, {LABELLED_CTE}, {_sequences_sql("labelled")},
matrices AS (
    SELECT id, count(*) - count(vector) AS n_missing,
           flatten(list(coalesce(vector, list_resize([]::FLOAT[], 200, 0::FLOAT)) ORDER BY place)) AS matrix
    FROM (SELECT id, unnest(kept) AS word_id, unnest(range(len(kept))) AS place FROM sequences)
    LEFT JOIN vectors USING (word_id)
    GROUP BY id
)
SELECT item_id, label, len(kept)::INT AS n_positions, coalesce(n_missing, 0)::INT AS n_missing,
       coalesce(matrix, []) AS matrix
FROM sequences LEFT JOIN matrices USING (id)
"""

# Forward pass from ``sequences`` to ``cnn_outputs``. A five-position window with no vectors outputs only the bias.
_CNN_FORWARD_CTE = f"""
filters AS (SELECT * FROM saved_layers WHERE model = 'cnn' AND layer_no = 1),
effects AS MATERIALIZED (
    SELECT word_id, unit_no, shift, list_dot_product(vector, weights) AS effect
    FROM (SELECT word_id, vector::DOUBLE[] AS vector, unnest(range(5)) AS shift FROM vectors)
    JOIN (
        SELECT unit_no, shift, weights[200 * shift + 1:200 * shift + 200] AS weights
        FROM (SELECT *, unnest(range(5)) AS shift FROM filters)
    ) USING (shift)
),
runs AS (
    SELECT id, unit_no, place - shift AS run, sum(effect) AS outcome
    FROM (SELECT id, unnest(kept) AS word_id, unnest(range(len(kept))) AS place FROM sequences)
    JOIN effects USING (word_id)
    WHERE place - shift BETWEEN 0 AND 495
    GROUP BY id, unit_no, run
),
greatest_runs AS (
    SELECT id, unit_no, CASE WHEN count(*) = 496 THEN max(outcome) ELSE greatest(max(outcome), 0) END AS outcome
    FROM runs GROUP BY id, unit_no
),
pooled AS (
    SELECT id, list(greatest(bias + coalesce(outcome, 0), 0) ORDER BY unit_no) AS features
    FROM (SELECT id, unnest(range(256)) AS unit_no FROM sequences)
    JOIN filters USING (unit_no) LEFT JOIN greatest_runs USING (id, unit_no)
    GROUP BY id
),
{layer_sql("hidden", "pooled", "cnn", 2, "greatest(z, 0)")},
{layer_sql("cnn_outputs", "hidden", "cnn", 3, "z")}"""

SCORE_TEXT_CNN = f"""
WITH {_VECTORS_CTE}, {UNLABELLED_CTE}, {_sequences_sql("unlabelled")}, {_CNN_FORWARD_CTE}
SELECT id AS item_id, -ln(1 + exp(features[2] - features[1])) AS log_prob_negative,
       -ln(1 + exp(features[1] - features[2])) AS log_prob_positive, (features[2] > features[1])::INT AS prediction
FROM cnn_outputs
"""

SAVED_MODEL_RANKING = f"""
WITH RECURSIVE {GROUND_TRUTH_CTE}, {predictions_sql("truths")}, {_VECTORS_CTE}, {_sequences_sql("truths")}, {_CNN_FORWARD_CTE},
judged AS (
    SELECT model, label, prediction FROM predictions
    UNION ALL SELECT 'cnn', label, (features[2] > features[1])::INT FROM cnn_outputs JOIN truths USING (id)
)
{model_ranking_sql("judged")}
"""
