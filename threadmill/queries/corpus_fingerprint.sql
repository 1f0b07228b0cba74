-- One hash of all conversation fingerprints, by way of a hash per four-digit prefix.
-- uses: conversation_fingerprints
WITH prefixes AS (
    SELECT
        left(fingerprint, 4) AS prefix,
        count(*) AS members,
        sha256(string_agg(fingerprint, '' ORDER BY fingerprint)) AS digest
    FROM conversation_fingerprints
    GROUP BY ALL
)
SELECT
    coalesce(sum(members), 0)::BIGINT AS conversation_count,
    sha256(coalesce(string_agg(digest, '' ORDER BY prefix), '')) AS messages_hash
FROM prefixes
