-- The share of completed conversations among the labelled ones that have each variable value.
-- uses: signals
SELECT
    signal_name AS var_name,
    signal_value AS var_value,
    count(DISTINCT conversation_id) AS conversation_count,
    count(DISTINCT conversation_id) FILTER (WHERE completion IS NOT NULL) AS labelled_count,
    count(DISTINCT conversation_id) FILTER (WHERE completion <> 0) AS completed_count,
    completed_count / nullif(labelled_count, 0) AS completion_rate
FROM signals
LEFT JOIN conversation_labels USING (conversation_id)
WHERE kind = 'variable'
GROUP BY signal_name, signal_value
