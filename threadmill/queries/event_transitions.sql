-- How often each event type is followed by each other one in the next message that has events.
-- uses: signals
WITH steps AS (
    SELECT DISTINCT
        conversation_id,
        dense_rank() OVER (PARTITION BY conversation_id ORDER BY source_file, conversation_pos, order_index) AS step,
        signal_name
    FROM signals
    WHERE kind = 'event'
),
counts AS (
    SELECT earlier.signal_name AS from_type, later.signal_name AS to_type, count(*) AS transition_count
    FROM steps AS earlier
    JOIN steps AS later ON later.conversation_id = earlier.conversation_id AND later.step = earlier.step + 1
    GROUP BY ALL
)
SELECT *, transition_count / sum(transition_count) OVER (PARTITION BY from_type) AS probability
FROM counts
