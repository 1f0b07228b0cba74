-- Weekly counts of each event type and label.
-- uses: signals
WITH traffic AS (
    SELECT date_trunc('week', make_timestamp(epoch_us(created_at)))::DATE AS week_start, count(*) AS message_count
    FROM chat_messages
    GROUP BY ALL
),
weekly AS (
    SELECT
        date_trunc('week', make_timestamp(epoch_us(created_at)))::DATE AS week_start,
        signal_name AS event_type,
        signal_value AS label,
        count(*) AS event_count,
        count(DISTINCT conversation_id) AS conversation_count
    FROM signals
    WHERE kind = 'event'
    GROUP BY ALL
),
week_before AS (
    SELECT week_start + 7 AS week_start, event_type, label, event_count AS previous_count FROM weekly
)
SELECT weekly.*, event_count / message_count AS events_per_message, coalesce(previous_count, 0) AS previous_count
FROM weekly
JOIN traffic USING (week_start)
LEFT JOIN week_before USING (week_start, event_type, label)
