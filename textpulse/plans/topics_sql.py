"""DuckDB SQL giving the expected results of the topic reports."""

from textpulse.plans.common_sql import (
    HOURLY_WINDOW_COUNTS_CTE,
    MINUTE_TOP_TEN_CTE,
    TOPIC_WORDS_CTE,
    hour_time_sql,
    minute_time_sql,
)

_HOURLY_COUNTS_CTE = (
    "hourly AS (SELECT hour, word, count(*) AS n FROM topic_words GROUP BY hour, word)"
)
_WORD_TOTALS_CTE = """totals AS (
    SELECT word, count(*) AS n, count(DISTINCT id) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, word) AS rank
    FROM topic_words GROUP BY word
)"""

TOP_TOPICS = f"WITH {TOPIC_WORDS_CTE}, {_WORD_TOTALS_CTE} SELECT rank::INT AS rank, word, n FROM totals WHERE rank <= 10"

TOPIC_WORD_COUNTS = f"WITH {TOPIC_WORDS_CTE}, {_WORD_TOTALS_CTE} SELECT * FROM totals"

HOURLY_TOP_TOPICS = f"""
WITH {TOPIC_WORDS_CTE}, {HOURLY_WINDOW_COUNTS_CTE}
SELECT {hour_time_sql("window_end")} AS window_end, rank::INT AS rank, word, n FROM window_counts WHERE rank <= 10
"""

SLIDING_WORD_COUNTS = f"""
WITH {TOPIC_WORDS_CTE},
counts AS (
    SELECT word, window_end, count(*) AS n
    FROM (SELECT word, unnest(range(minute, minute + 360)) AS window_end FROM topic_words)
    GROUP BY word, window_end
)
SELECT word, {minute_time_sql("min(window_end)")} AS first_end, {minute_time_sql("max(window_end)")} AS last_end, n
FROM (SELECT *, window_end - row_number() OVER (PARTITION BY word, n ORDER BY window_end) AS span FROM counts)
GROUP BY word, n, span
"""

TOP_TEN_SPELLS = f"""
WITH {TOPIC_WORDS_CTE}, {MINUTE_TOP_TEN_CTE}
SELECT word, {minute_time_sql("min(window_end)")} AS first_end, {minute_time_sql("max(window_end)")} AS last_end,
       count(*) AS n_minutes, min(rank) AS best_rank, max(n) AS peak_count
FROM (SELECT *, window_end - row_number() OVER (PARTITION BY word ORDER BY window_end) AS spell FROM top_tens)
GROUP BY word, spell
"""

RISING_TOPICS = f"""
WITH {TOPIC_WORDS_CTE}, {_HOURLY_COUNTS_CTE},
earlier AS (SELECT unnest(range(hour + 1, hour + 7)) AS hour, word, n FROM hourly),
compared AS (
    SELECT hour, word, n, coalesce(n_before, 0)::BIGINT AS n_before, volume_before,
           n * volume_before - coalesce(n_before, 0) * volume AS surplus
    FROM hourly
    JOIN (SELECT hour, sum(n) AS volume FROM hourly GROUP BY hour) USING (hour)
    JOIN (SELECT hour, sum(n) AS volume_before FROM earlier GROUP BY hour) USING (hour)
    LEFT JOIN (SELECT hour, word, sum(n) AS n_before FROM earlier GROUP BY hour, word) USING (hour, word)
)
SELECT {hour_time_sql("hour")} AS hour_start,
       row_number() OVER (PARTITION BY hour ORDER BY surplus DESC, word)::INT AS rank,
       word, n, n_before, surplus / volume_before AS excess
FROM compared WHERE surplus > 0 QUALIFY rank <= 10
"""

STOP_WORD_CANDIDATES = f"""
WITH {TOPIC_WORDS_CTE}, {_HOURLY_COUNTS_CTE}
SELECT word, count(*) FILTER (rank <= 50) AS n_hours, sum(n)::BIGINT AS n,
       sum(n) / (SELECT count(*) FROM topic_words) AS share
FROM (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY n DESC, word) AS rank FROM hourly)
GROUP BY word HAVING 5 * n_hours >= 4 * (SELECT count(DISTINCT hour) FROM hourly)
"""

TOPIC_COMPANIONS = f"""
WITH {TOPIC_WORDS_CTE}, {_WORD_TOTALS_CTE},
held AS (SELECT DISTINCT id, word, n_rows, rank FROM topic_words JOIN totals USING (word)),
together AS (
    SELECT topic.word AS topic, other.word AS companion, count(*) AS n_together,
           count(*) * (SELECT count(*) FROM feed) / (topic.n_rows * other.n_rows) AS lift
    FROM held AS topic JOIN held AS other ON topic.id = other.id AND topic.word <> other.word
    WHERE topic.rank <= 100
    GROUP BY topic.word, other.word, topic.n_rows, other.n_rows
)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY n_together DESC, companion)::INT AS rank,
       companion, n_together, lift
FROM together QUALIFY rank <= 10
"""

# The exact counts that ``approx_window_distincts`` estimates.
EXACT_WINDOW_DISTINCTS = f"""
WITH {TOPIC_WORDS_CTE},
windows AS (SELECT *, unnest(range(hour + 1, hour + 7)) AS closing FROM feed)
SELECT {hour_time_sql("closing")} AS window_end, count(DISTINCT id) AS n_rows, count(DISTINCT post_id) AS n_posts,
       count(DISTINCT author_id) AS n_authors, count(DISTINCT word) AS n_words
FROM windows LEFT JOIN (SELECT id, word FROM topic_words) USING (id)
GROUP BY closing
"""
