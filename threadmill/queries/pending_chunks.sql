-- The chunks without a good call, and what happened to them last.
-- uses: chunks checked_calls
SELECT
    conversation_id,
    chunk_index,
    count(call_id) AS attempts,
    last(outcome ORDER BY called_at, call_id) AS last_outcome,
    max(called_at) AS last_called_at,
    chunk_text
FROM chunks LEFT JOIN checked_calls USING (conversation_id, chunk_index)
GROUP BY ALL
HAVING count(*) FILTER (outcome = 'good') = 0
