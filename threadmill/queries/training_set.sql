-- Features with each of their label rows, or with stand-in labels.
-- uses: conversation_features
SELECT
    conversation_features.*,
    coalesce(next_artifact, 'unknown') AS next_artifact,
    coalesce(next_blocker, 'unknown') AS next_blocker,
    coalesce(completion, 0) AS completion
FROM conversation_features
LEFT JOIN conversation_labels USING (conversation_id)
