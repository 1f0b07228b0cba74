-- How each logged call ended, and the number of items in a good reply.
-- uses: checked_calls
SELECT
    call_id,
    conversation_id,
    chunk_index,
    outcome,
    CASE WHEN outcome = 'good' THEN len(events) END AS event_count,
    CASE WHEN outcome = 'good' THEN len(variables) END AS variable_count
FROM checked_calls
