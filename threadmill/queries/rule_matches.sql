-- The winning pattern of each message and rule, with its text and span.
-- uses: signals
SELECT
    source_file,
    conversation_pos,
    order_index,
    rule_pos,
    pattern_pos,
    matched_text,
    span_start,
    span_start + length(matched_text) AS span_end
FROM signals
