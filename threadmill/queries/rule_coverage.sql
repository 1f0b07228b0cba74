-- How often each pattern occurs and wins.
-- uses: usable_patterns pattern_occurrences
SELECT
    rule_pos,
    pattern_pos,
    listed.pattern,
    count(wins) AS match_count,
    count(DISTINCT conversation_id) AS conversation_count,
    count(*) FILTER (WHERE wins) AS win_count
FROM usable_patterns AS listed
LEFT JOIN pattern_occurrences USING (rule_pos, pattern_pos)
WHERE listed.pack = 'base'
GROUP BY ALL
