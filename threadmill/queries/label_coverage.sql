-- How the labels and the stored conversations fit each other.
WITH labelled AS (
    SELECT
        conversation_id,
        count(*) AS label_rows,
        count(DISTINCT [next_artifact, next_blocker, completion::VARCHAR]) AS distinct_labels
    FROM conversation_labels
    WHERE conversation_id IS NOT NULL
    GROUP BY conversation_id
)
SELECT
    conversation_id,
    coalesce(labelled.label_rows, 0) AS label_rows,
    coalesce(labelled.distinct_labels, 0) AS distinct_labels,
    CASE
        WHEN has_messages IS NULL THEN 'orphan'
        WHEN labelled.label_rows IS NULL THEN 'unlabelled'
        WHEN labelled.distinct_labels > 1 THEN 'conflict'
        ELSE 'ok'
    END AS status
FROM labelled
FULL JOIN (SELECT DISTINCT conversation_id, true AS has_messages FROM chat_messages) USING (conversation_id)
