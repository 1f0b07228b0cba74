-- Each pattern of each usable rule, with the signal that the rule stands for.
-- uses: rule_statuses
SELECT
    pack,
    rule_pos,
    kind,
    if(kind = 'event', event_type, var_name) AS signal_name,
    if(kind = 'event', coalesce(label, event_type), var_value) AS signal_value,
    coalesce(confidence, 0.6) AS confidence,
    unnest(range(len(patterns))) AS pattern_pos,
    unnest(patterns) AS pattern
FROM extraction_rules
WHERE rule_pos IN (SELECT rule_pos FROM rule_statuses WHERE status = 'usable')
