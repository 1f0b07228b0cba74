-- One row per message and matching rule, numbered in message order and then rule order.
-- uses: pattern_occurrences
SELECT *, row_number() OVER (ORDER BY source_file, conversation_pos, order_index, rule_pos) AS signal_no
FROM pattern_occurrences
WHERE wins
