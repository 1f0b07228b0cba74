-- The leftmost match in every message of every pattern of the pack in use.
-- DuckDB's word boundaries know only ASCII, so those at either end of a pattern are spelled out.
-- uses: usable_patterns
WITH bare AS (
    SELECT *, regexp_replace(pattern, '^\\b|\\b$', '', 'g') AS core FROM usable_patterns WHERE pack = 'base'
),
candidates AS MATERIALIZED (
    SELECT
        *,
        '(?is)^(' || if(starts_with(pattern, '\b'), '|.*?[^\pL\pN_]', '.*?') || ')(' || core || ')'
            || if(ends_with(pattern, '\b'), '(?:[^\pL\pN_]|$)', '') AS anchored
    FROM chat_messages
    JOIN bare ON regexp_matches(content, '(?i)' || core)
),
located AS MATERIALIZED (
    SELECT
        * EXCLUDE (content, core, anchored),
        length(regexp_extract(content, anchored, 1)) AS span_start,
        regexp_extract(content, anchored, 2) AS matched_text
    FROM candidates
)
SELECT
    *,
    pattern_pos = min(pattern_pos) OVER (PARTITION BY source_file, conversation_pos, order_index, rule_pos) AS wins
FROM located
WHERE matched_text <> ''
