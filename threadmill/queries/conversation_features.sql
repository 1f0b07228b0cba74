-- The 14 features of every conversation.
-- uses: signals
WITH words AS (
    SELECT conversation_id, unnest(regexp_split_to_array(lower(content), '[\pZ\t-\r\x1c-\x1f\x{85}]+')) AS word
    FROM chat_messages
),
contributions AS (
    SELECT conversation_id, 1 AS messages, length(content) AS chars FROM chat_messages
    UNION ALL BY NAME
    SELECT
        conversation_id,
        CASE
            WHEN word IN ('great', 'success') THEN 2
            WHEN word IN ('good', 'works') THEN 1
            WHEN word IN ('bad', 'issue') THEN -1
            WHEN word IN ('error', 'fail') THEN -2
        END AS score
    FROM words
    UNION ALL BY NAME
    SELECT
        conversation_id,
        if(kind = 'event', signal_name, NULL) AS event_type,
        if(kind = 'variable', signal_name, NULL) AS var_name
    FROM signals
)
SELECT
    conversation_id,
    sum(messages)::DOUBLE AS message_count,
    sum(chars)::DOUBLE AS char_count,
    coalesce(sum(score), 0)::DOUBLE AS sentiment,
    (count(*) FILTER (WHERE event_type = 'intent'))::DOUBLE AS event_intent,
    (count(*) FILTER (WHERE event_type = 'constraint'))::DOUBLE AS event_constraint,
    (count(*) FILTER (WHERE event_type = 'decision'))::DOUBLE AS event_decision,
    (count(*) FILTER (WHERE event_type = 'blocker'))::DOUBLE AS event_blocker,
    (count(*) FILTER (WHERE event_type = 'action_request'))::DOUBLE AS event_action_request,
    (count(*) FILTER (WHERE event_type = 'outcome'))::DOUBLE AS event_outcome,
    (count(*) FILTER (WHERE event_type = 'next_step'))::DOUBLE AS event_next_step,
    (count(*) FILTER (WHERE event_type = 'metric'))::DOUBLE AS event_metric,
    (count(*) FILTER (WHERE event_type = 'tool_use'))::DOUBLE AS event_tool_use,
    (count(*) FILTER (WHERE event_type = 'constraint') > 0)::DOUBLE AS has_constraints,
    (count(*) FILTER (WHERE var_name = 'requested_artifact') > 0)::DOUBLE AS has_artifact_request
FROM contributions
GROUP BY conversation_id
