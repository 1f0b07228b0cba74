-- Whether each rule is usable, or the first reason why it is not.
SELECT
    rule_pos,
    pack,
    coalesce(rule_id, 'unknown') AS rule_id,
    CASE
        WHEN (kind IN ('event', 'variable') AND len(patterns) > 0) IS NOT TRUE THEN 'skipped'
        WHEN rule_pos IN (
            SELECT rule_pos
            FROM (SELECT rule_pos, unnest(patterns) AS pattern FROM extraction_rules)
            WHERE try(regexp_matches('', pattern)) IS NOT FALSE
        ) THEN 'bad_pattern'
        WHEN kind = 'event' AND coalesce(event_type, '') NOT IN (
            'intent', 'constraint', 'decision', 'blocker', 'action_request',
            'outcome', 'next_step', 'metric', 'tool_use'
        ) THEN 'bad_event_type'
        WHEN kind = 'variable' AND var_name IS NULL THEN 'bad_var_name'
        WHEN kind = 'variable' AND coalesce(var_type, '') NOT IN ('string', 'int', 'float', 'bool', 'enum', 'json')
            THEN 'bad_var_type'
        ELSE 'usable'
    END AS status
FROM extraction_rules
