-- Each conversation's text in slices of 6,000 characters.
WITH texts AS (
    SELECT conversation_id, string_agg(content, chr(10) ORDER BY source_file, conversation_pos, order_index) AS whole
    FROM chat_messages
    GROUP BY conversation_id
)
SELECT
    conversation_id,
    first_char // 6000 AS chunk_index,
    substring(whole, first_char + 1, 6000) AS chunk_text,
    length(chunk_text) AS chunk_chars
FROM (SELECT *, unnest(range(0, length(whole), 6000)) AS first_char FROM texts)
