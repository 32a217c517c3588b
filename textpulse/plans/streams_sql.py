"""DuckDB SQL over the static tables, giving each streaming job's expected result after it processes all input."""

from textpulse.plans.common_sql import (
    FEED_CTE,
    HOURLY_WINDOW_COUNTS_CTE,
    LINEAR_SCORES_CTE,
    MINUTE_TOP_TEN_CTE,
    TOPIC_WORDS_CTE,
    GROUND_TRUTH_CTE,
    LOGGED_PREDICTIONS_CTE,
    features_sql,
    hour_sql,
    hour_time_sql,
    minute_time_sql,
    predictions_sql,
    tokens_sql,
    utc_sql,
)

_ARRIVAL_DELAY_SECONDS_SQL = "(epoch_us(received_at) - epoch_us(posted_at)) / 1e6"

STREAM_ANALYZER = f"""
WITH RECURSIVE {TOPIC_WORDS_CTE}, {MINUTE_TOP_TEN_CTE}, {predictions_sql("feed")}
SELECT {minute_time_sql("minute")} AS batch_end, model, count(*) AS n_posts, sum(prediction)::BIGINT AS n_positive,
       word AS top_word, n AS top_count
FROM predictions LEFT JOIN top_tens ON window_end = minute AND rank = 1
GROUP BY minute, model, word, n
"""

STREAM_TRENDING_TOPICS = f"""
WITH {TOPIC_WORDS_CTE}, {MINUTE_TOP_TEN_CTE}
SELECT {minute_time_sql("window_end")} AS window_end, rank, word, n FROM top_tens
"""

STREAM_FULL_TOPIC_SNAPSHOT = f"""
WITH {TOPIC_WORDS_CTE}
SELECT word, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, word) AS rank,
       {minute_time_sql("SELECT max(minute) FROM feed")} AS window_end
FROM topic_words WHERE minute > (SELECT max(minute) FROM feed) - 360
GROUP BY word
"""

STREAM_EVENT_TIME_TOPICS = f"""
WITH {TOPIC_WORDS_CTE},
timely AS (
    SELECT word, {hour_sql("posted_at")} + unnest(range(1, 7)) AS closing FROM topic_words WHERE abs({_ARRIVAL_DELAY_SECONDS_SQL}) <= 600
)
SELECT {hour_time_sql("closing")} AS window_end,
       row_number() OVER (PARTITION BY closing ORDER BY count(*) DESC, word)::INT AS rank, word, count(*) AS n
FROM timely GROUP BY closing, word QUALIFY rank <= 10
"""

STREAM_WORD_TOTALS = f"""
WITH {TOPIC_WORDS_CTE}
SELECT word, count(*) AS n, {utc_sql("min(received_at)")} AS first_seen, {utc_sql("max(received_at)")} AS last_seen
FROM topic_words GROUP BY word
"""

# The exact counts that ``approx_top_topics`` estimates.
EXACT_WINDOW_COUNTS = f"""
WITH {TOPIC_WORDS_CTE}, {HOURLY_WINDOW_COUNTS_CTE}
SELECT {hour_time_sql("window_end")} AS window_end, word, n, sum(n) OVER (PARTITION BY window_end)::BIGINT AS n_total
FROM window_counts
"""

STREAM_SENTIMENT_SCORING = f"""
WITH RECURSIVE {FEED_CTE}, {predictions_sql("feed")}
SELECT post_id, {utc_sql("received_at")} AS received_at, model,
       strftime({utc_sql("predictions.received_at")}, '%m-%d %H:%M') AS logged_time, text AS original_text, prediction
FROM predictions
"""

STREAM_SENTIMENT_WINDOWS = f"""
WITH RECURSIVE {FEED_CTE}, {predictions_sql("feed")}
SELECT {minute_time_sql("closing")} AS window_end, model, count(*) AS n_rows, sum(prediction)::BIGINT AS n_positive,
       avg(prediction) AS positive_share
FROM (SELECT model, prediction, unnest(range(minute, minute + 360)) AS closing FROM predictions)
WHERE closing <= (SELECT max(minute) FROM feed)
GROUP BY closing, model
"""

STREAM_FIRST_DELIVERIES = f"""
WITH {FEED_CTE},
posts AS (SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
{features_sql("posts")}, {LINEAR_SCORES_CTE}
SELECT post_id, {utc_sql("received_at")} AS received_at, text AS original_text, positive AS prediction
FROM posts JOIN sentiments USING (id)
"""

STREAM_ARCHIVE_CONTENTS = f"""
WITH {FEED_CTE}
SELECT {hour_time_sql("hour")} AS hour_start, count(*) AS n_rows, count(DISTINCT post_id) AS n_posts,
       count(*) - count(text) AS n_null_texts, coalesce(sum(strlen(text)), 0)::BIGINT AS n_bytes
FROM feed GROUP BY hour
"""

STREAM_FEED_HEALTH = f"""
WITH {FEED_CTE}
SELECT {minute_time_sql("minute")} AS batch_end, count(*) AS n_rows, count(*) - count(posted_at) AS n_undated,
       count(*) FILTER ({_ARRIVAL_DELAY_SECONDS_SQL} > 600) AS n_late, max({_ARRIVAL_DELAY_SECONDS_SQL}) AS max_delay_seconds,
       coalesce(minute - lag(minute) OVER (ORDER BY minute) - 1, 0) AS idle_minutes_before
FROM feed GROUP BY minute
"""

STREAM_VOCABULARY_DRIFT = f"""
WITH {FEED_CTE},
words AS (
    SELECT *, word IN (SELECT word FROM saved_word_vectors) AS known
    FROM (SELECT id, hour, unnest({tokens_sql("text")}) AS word FROM feed)
),
leaders AS (
    SELECT hour, word AS top_unknown FROM words WHERE NOT known GROUP BY hour, word
    QUALIFY row_number() OVER (PARTITION BY hour ORDER BY count(*) DESC, word) = 1
)
SELECT {hour_time_sql("hour")} AS hour_start, count(DISTINCT id) AS n_rows, count(word) AS n_tokens,
       count(*) FILTER (NOT known) AS n_unknown, n_unknown / nullif(n_tokens, 0) AS unknown_share,
       n_rows - count(DISTINCT id) FILTER (known) AS n_blind, top_unknown
FROM feed LEFT JOIN words USING (id, hour) LEFT JOIN leaders USING (hour)
GROUP BY hour, top_unknown
"""

STREAM_ACCURACY_MONITOR = f"""
WITH {LOGGED_PREDICTIONS_CTE}, {GROUND_TRUTH_CTE},
tallies AS (
    SELECT model, {hour_time_sql(hour_sql("labelled_at"))} AS hour_start, count(*) AS n,
           count(*) FILTER (prediction = label) AS n_correct
    FROM verdicts JOIN truths USING (post_id) GROUP BY model, hour_start
)
SELECT *, sum(n_correct) OVER so_far / sum(n) OVER so_far AS running_accuracy
FROM tallies WINDOW so_far AS (PARTITION BY model ORDER BY hour_start)
"""
