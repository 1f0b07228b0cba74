-- Each plain-text document as a conversation of one message.
WITH notes AS (
    SELECT
        doc_id,
        regexp_replace(
            regexp_replace(text, '\r\n?', chr(10), 'g'),
            '^[\pZ\t-\r\x1c-\x1f\x{85}]+|[\pZ\t-\r\x1c-\x1f\x{85}]+$',
            '',
            'g'
        ) AS content
    FROM documents
)
SELECT
    doc_id::VARCHAR AS conversation_id,
    doc_id || '-0' AS message_id,
    NULL::TIMESTAMP AS created_at,
    'user' AS role,
    content,
    sha256(content) AS content_hash,
    greatest(length(content) // 4, 1) AS tokens_est,
    doc_id || '.txt' AS source_file,
    0::BIGINT AS conversation_pos,
    0::BIGINT AS order_index
FROM notes
WHERE content <> ''
