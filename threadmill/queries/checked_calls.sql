-- Each logged call once, with its outcome and the items of its reply.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(response) THEN response::JSON END AS reply FROM (SELECT DISTINCT * FROM model_calls)
), listed AS (
    SELECT *, reply -> '$.events[*]' AS events, reply -> '$.variables[*]' AS variables FROM parsed
)
SELECT
    *,
    CASE
        WHEN http_status IS NULL THEN 'unreachable'
        WHEN http_status <> 200 THEN 'refused'
        WHEN coalesce(response, '') = '' THEN 'empty'
        WHEN reply IS NULL THEN 'not_json'
        WHEN json_type(reply) = 'OBJECT'
            AND coalesce(json_type(reply, 'events'), 'ARRAY') = 'ARRAY'
            AND coalesce(json_type(reply, 'variables'), 'ARRAY') = 'ARRAY'
            AND events = [item FOR item IN events IF json_type(item, ['label', 'event_text']) = ['VARCHAR', 'VARCHAR']
                AND (item ->> 'event_type') IN ('intent', 'constraint', 'decision', 'blocker', 'action_request',
                    'outcome', 'next_step', 'metric', 'tool_use')]
            AND variables = [item FOR item IN variables
                IF json_type(item, ['var_name', 'var_source_text', 'rule_id']) = ['VARCHAR', 'VARCHAR', 'VARCHAR']
                AND (item ->> 'var_type') IN ('string', 'int', 'float', 'bool', 'enum', 'json')]
            AND events || variables = [item FOR item IN events || variables
                IF regexp_full_match(item -> 'confidence', '-?\d[-+.\deE]*|"[+-]?\d+(\.\d+)?"')]
            THEN 'good'
        ELSE 'invalid'
    END AS outcome
FROM listed
