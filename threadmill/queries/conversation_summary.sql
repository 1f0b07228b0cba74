-- The numbers of messages, events and variables of every conversation.
-- uses: signals
SELECT
    conversation_id,
    count(*) FILTER (WHERE kind = 'message') AS message_count,
    count(*) FILTER (WHERE kind = 'event') AS event_count,
    count(*) FILTER (WHERE kind = 'variable') AS variable_count
FROM (SELECT conversation_id, kind FROM signals UNION ALL SELECT conversation_id, 'message' FROM chat_messages)
GROUP BY conversation_id
