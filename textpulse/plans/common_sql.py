"""Building blocks of the DuckDB statements of the jobs' results.

They favour the plainest formulation over speed, and share no code with the jobs, so that they can expose the
jobs' mistakes. Upper-case constants are named subqueries for a ``WITH`` clause.
"""

from __future__ import annotations

_MENTION_PATTERN = "@[A-Za-z0-9_]+"
_HTML_ENTITY_PATTERN = "&(lt)?(gt)?(amp)?(quot)?;"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip_mentions_then_entities_sql(text: str) -> str:
    """The text without mentions, and then without entities."""
    return f"regexp_replace(regexp_replace({text}, '{_MENTION_PATTERN}', '', 'g'), '{_HTML_ENTITY_PATTERN}', '', 'g')"


def strip_entities_then_mentions_sql(text: str) -> str:
    """The text without entities, and then without mentions."""
    return f"regexp_replace(regexp_replace({text}, '{_HTML_ENTITY_PATTERN}', '', 'g'), '{_MENTION_PATTERN}', '', 'g')"


def raw_tokens_sql(text: str) -> str:
    """The tokens of uncleaned text. Unicode lower-cases U+0130 to 'i' and a combining dot; DuckDB drops the dot."""
    return f"regexp_extract_all(lower(replace(coalesce({text}, ''), chr(304), 'i' || chr(775))), '[a-z0-9_]+')"


def tokens_sql(text: str) -> str:
    """The tokens that the classifiers see."""
    return raw_tokens_sql(strip_mentions_then_entities_sql(text))


def parse_number_sql(text: str) -> str:
    """The finite decimal number that the text reads as, or null."""
    value = f"try_cast(trim({text}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, ' *{DECIMAL_PATTERN} *') AND isfinite({value}) THEN {value} + 0.0 END"


def minute_sql(instant: str) -> str:
    """The number of the end of the instant's minute."""
    return f"(floor(epoch_us({instant}) / 60e6)::BIGINT + 1)"


def hour_sql(instant: str) -> str:
    """The number of the instant's hour."""
    return f"floor(epoch_us({instant}) / 3600e6)::BIGINT"


def minute_time_sql(minute: str) -> str:
    """The UTC time of a numbered minute."""
    return f"make_timestamp(({minute})::BIGINT * 60000000)"


def hour_time_sql(hour: str) -> str:
    """The UTC time of a numbered hour."""
    return minute_time_sql(f"({hour}) * 60")


def utc_sql(instant: str) -> str:
    """An instant as UTC time without a zone."""
    return f"make_timestamp(epoch_us({instant}))"


FEED_CTE = f"""feed AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *, {minute_sql("received_at")} AS minute, {hour_sql("received_at")} AS hour
    FROM stream_posts
)"""

TOPIC_WORDS_CTE = f"""{FEED_CTE}, topic_words AS (
    SELECT * EXCLUDE (piece), lower(piece) AS word
    FROM (
        SELECT * EXCLUDE (text), unnest(regexp_extract_all({strip_entities_then_mentions_sql("text")}, '[A-Za-z0-9_]+')) AS piece
        FROM feed
    )
    WHERE lower(piece) NOT IN (SELECT word FROM stop_words WHERE for_topics)
)"""

HOURLY_WINDOW_COUNTS_CTE = """window_counts AS (
    SELECT window_end, word, count(*) AS n,
           row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, word) AS rank
    FROM (SELECT word, unnest(range(hour + 1, hour + 7)) AS window_end FROM topic_words)
    GROUP BY window_end, word
)"""

MINUTE_TOP_TEN_CTE = """top_tens AS (
    SELECT window_end, word, sum(n)::BIGINT AS n,
           row_number() OVER (PARTITION BY window_end ORDER BY sum(n) DESC, word)::INT AS rank
    FROM (
        SELECT word, n, unnest(range(minute, minute + 360)) AS window_end
        FROM (SELECT minute, word, count(*) AS n FROM topic_words GROUP BY minute, word)
    )
    WHERE window_end <= (SELECT max(minute) FROM feed)
    GROUP BY window_end, word
    QUALIFY rank <= 10
)"""

LABELLED_CTE = f"""labelled AS (
    SELECT item_id AS id, item_id, number::INT AS label, sentiment_text AS text,
           ('0x' || left(md5('1234:' || item_id), 8))::BIGINT % 10000 AS bucket
    FROM (SELECT *, {parse_number_sql("sentiment")} AS number FROM train_posts)
    WHERE number IN (0, 1)
)"""

UNLABELLED_CTE = (
    "unlabelled AS (SELECT item_id AS id, sentiment_text AS text FROM test_posts)"
)

LOGGED_PREDICTIONS_CTE = """verdicts AS (
    SELECT post_id, model, prediction FROM prediction_log WHERE prediction IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY post_id, model ORDER BY batch_no DESC, prediction DESC) = 1
)"""

GROUND_TRUTH_CTE = """truths AS (
    SELECT post_id AS id, * FROM hand_labels WHERE post_id IS NOT NULL AND label IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY labelled_at DESC, label_id DESC) = 1
)"""


def features_sql(posts: str) -> str:
    """Subqueries that end in ``featurized``, for a relation with a unique ``id`` and a ``text``."""
    return f"""tokenized AS (SELECT id, {tokens_sql("text")} AS tokens FROM {posts}),
    dimension_sums AS (
        SELECT id, dimension, sum(value::DOUBLE) AS total, count(*) AS n_known
        FROM (
            SELECT id, unnest(vector) AS value, unnest(range(128)) AS dimension
            FROM (SELECT id, unnest(tokens) AS word FROM tokenized) JOIN saved_word_vectors USING (word)
        )
        GROUP BY id, dimension
    ),
    summed AS (
        SELECT id, len(tokens)::INT AS n_tokens, coalesce(n_known, 0)::INT AS n_known,
               coalesce(totals, list_transform(range(128), lambda i: 0::DOUBLE)) AS sums
        FROM tokenized LEFT JOIN (
            SELECT id, list(total ORDER BY dimension) AS totals, max(n_known) AS n_known FROM dimension_sums GROUP BY id
        ) USING (id)
    ),
    featurized AS MATERIALIZED (
        SELECT id, n_tokens, n_known, list_transform(sums, lambda x: x / greatest(n_tokens, 1)) AS embedding,
               list_transform(sums, lambda x: CASE WHEN norm > 0 THEN x / norm ELSE 0 END) AS features
        FROM (SELECT *, sqrt(list_dot_product(sums, sums)) AS norm FROM summed)
    )"""


def layer_sql(name: str, below: str, model: str, layer_no: int, activation: str) -> str:
    """A subquery that applies one saved layer to the ``features`` of another; ``activation`` is in terms of ``z``."""
    return f"""{name} AS (
        SELECT id, list({activation} ORDER BY unit_no) AS features
        FROM (
            SELECT id, unit_no, bias + list_dot_product(weights, features) AS z
            FROM (SELECT id, features, '{model}' AS model, {layer_no} AS layer_no FROM {below})
            JOIN saved_layers USING (model, layer_no)
        )
        GROUP BY id
    )"""


LINEAR_SCORES_CTE = f"""{layer_sql("logistic", "featurized", "logistic", 1, "z")},
    {layer_sql("svc", "featurized", "svc", 1, "z")},
    margins AS (
        SELECT id, 'logistic' AS model, features[1] AS margin FROM logistic
        UNION ALL SELECT id, 'svc', features[1] FROM svc
    ),
    sentiments AS (SELECT id, (features[1] > 0)::INT AS positive FROM logistic)"""

PERCEPTRON_SCORES_CTE = f"""{layer_sql("first_hidden", "featurized", "perceptron", 1, "1 / (1 + exp(-z))")},
    {layer_sql("second_hidden", "first_hidden", "perceptron", 2, "1 / (1 + exp(-z))")},
    {layer_sql("outputs", "second_hidden", "perceptron", 3, "exp(z)")},
    perceptron AS (SELECT id, features[2] / (features[1] + features[2]) AS probability FROM outputs)"""

# Needs WITH RECURSIVE.
FOREST_SCORES_CTE = """walk AS (
        SELECT id, unnest(range(100))::INT AS tree_no, 0 AS node_no FROM featurized
        UNION ALL
        SELECT id, tree_no, CASE WHEN features[feature_no + 1] <= threshold THEN left_no ELSE right_no END
        FROM walk JOIN saved_tree_nodes USING (tree_no, node_no) JOIN featurized USING (id)
        WHERE left_no >= 0
    ),
    forest AS (
        SELECT id, avg(n_positive / (n_negative + n_positive)) AS probability
        FROM walk JOIN saved_tree_nodes USING (tree_no, node_no) WHERE left_no < 0 GROUP BY id
    )"""


def predictions_sql(posts: str) -> str:
    """Subqueries that end in ``predictions``: each post once per saved classifier. They need WITH RECURSIVE."""
    return f"""{features_sql(posts)}, {LINEAR_SCORES_CTE}, {PERCEPTRON_SCORES_CTE}, {FOREST_SCORES_CTE},
    predictions AS (
        SELECT * FROM {posts} JOIN (
            SELECT id, model, (margin > 0)::INT AS prediction FROM margins
            UNION ALL SELECT id, 'perceptron', (probability > 0.5)::INT FROM perceptron
            UNION ALL SELECT id, 'random_forest', (probability > 0.5)::INT FROM forest
        ) USING (id)
    )"""


def model_ranking_sql(judged: str) -> str:
    """A query that ranks the models of a relation with ``model``, ``label`` and ``prediction``."""
    return f"""
    SELECT *, rank() OVER (ORDER BY accuracy DESC)::INT AS accuracy_rank,
           rank() OVER (ORDER BY f1_negative DESC)::INT AS f1_rank
    FROM (
        SELECT model, count(*) AS n, count(*) FILTER (prediction = label) / count(*) AS accuracy,
               2 * count(*) FILTER (prediction + label = 0) / greatest(sum(2 - prediction - label), 1) AS f1_negative,
               (avg(prediction) FILTER (label = 1) + avg(1 - prediction) FILTER (label = 0)) / 2 AS auc
        FROM {judged} GROUP BY model
    )"""


WORD_VECTORS_CTE = f"""word_vectors AS (
    SELECT parts[1] AS word, line_no, list_transform(parts[2:], lambda x: try_cast(x AS FLOAT)) AS vector
    FROM (SELECT line_no, string_split(line, ' ') AS parts FROM vector_lines)
    WHERE parts[1] <> '' AND len(parts) = 201 AND list_bool_and(list_transform(
        parts[2:], lambda x: regexp_full_match(x, '{DECIMAL_PATTERN}') AND coalesce(isfinite(try_cast(x AS FLOAT)), false)
    ))
    QUALIFY row_number() OVER (PARTITION BY parts[1] ORDER BY line_no DESC) = 1
)"""
