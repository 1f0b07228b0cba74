-- The items of each chunk's latest good call, and the rules' signals for conversations with a pending chunk.
-- uses: pending_chunks signals
WITH accepted AS (
    SELECT conversation_id, events, variables
    FROM checked_calls JOIN chunks USING (conversation_id, chunk_index)
    WHERE outcome = 'good'
    QUALIFY row_number() OVER (PARTITION BY conversation_id, chunk_index ORDER BY called_at DESC, call_id DESC) = 1
), items AS (
    SELECT conversation_id, 'event' AS kind,
        json_extract_string(unnest(events), ['event_type', 'label', 'event_text', 'confidence']) AS item
    FROM accepted
    UNION ALL
    SELECT conversation_id, 'variable',
        json_extract_string(unnest(variables), ['var_name', 'var_value', 'var_source_text', 'confidence'])
    FROM accepted
)
SELECT conversation_id, kind, item[1] AS signal_name, item[2] AS signal_value, item[3] AS matched_text,
    item[4]::DOUBLE AS confidence, 'llm' AS extractor
FROM items
UNION ALL
SELECT conversation_id, kind, signal_name, signal_value, matched_text, confidence, 'heuristic'
FROM signals
WHERE conversation_id IN (SELECT conversation_id FROM pending_chunks)
