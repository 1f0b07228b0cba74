-- The hash of each conversation's content hashes in message order.
SELECT
    conversation_id,
    count(*) AS message_count,
    sha256(string_agg(sha256(content), '' ORDER BY source_file, conversation_pos, order_index)) AS fingerprint
FROM chat_messages
GROUP BY conversation_id
