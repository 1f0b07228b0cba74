-- The count and the TF-IDF weight of every term of every conversation.
WITH counts AS (
    SELECT conversation_id, term, count(*) AS term_count
    FROM (
        SELECT conversation_id, unnest(regexp_extract_all(lower(content), '[\pL\pN_]{2,}')) AS term FROM chat_messages
    )
    WHERE term NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL
),
weighed AS (
    SELECT
        *,
        (SELECT count(DISTINCT conversation_id) FROM chat_messages) AS corpus_size,
        count(*) OVER (PARTITION BY term) AS holders
    FROM counts
)
SELECT conversation_id, term, term_count, raw / sqrt(sum(raw * raw) OVER (PARTITION BY conversation_id)) AS weight
FROM (SELECT *, term_count * (ln((1 + corpus_size) / (1 + holders)) + 1) AS raw FROM weighed)
