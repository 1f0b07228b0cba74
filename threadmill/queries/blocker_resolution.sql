-- How often and after how many messages each kind of blocker is followed by a success.
-- uses: signals
WITH numbered AS (
    SELECT
        source_file,
        conversation_pos,
        order_index,
        row_number() OVER (PARTITION BY conversation_id ORDER BY source_file, conversation_pos, order_index) AS place
    FROM chat_messages
),
placed AS (
    SELECT * FROM signals JOIN numbered USING (source_file, conversation_pos, order_index) WHERE kind = 'event'
)
SELECT
    blocker.signal_value AS label,
    count(*) AS blocker_count,
    count(success.place) AS resolved_count,
    avg(success.place - blocker.place) AS mean_distance
FROM (SELECT * FROM placed WHERE signal_name = 'blocker') AS blocker
ASOF LEFT JOIN (SELECT * FROM placed WHERE signal_name = 'outcome' AND signal_value = 'success') AS success
    ON blocker.conversation_id = success.conversation_id AND blocker.place < success.place
GROUP BY ALL
