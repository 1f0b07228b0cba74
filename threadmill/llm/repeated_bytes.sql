-- The bytes of each document that lie in a 200-byte string which starts twice, found by listing every such string.
-- Texts are spelled in hexadecimal, two digits a byte, and cut into short rows so that no position is far from a start.
WITH texts AS (
  SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents
), parts AS (
  SELECT doc_id, n_bytes, first, substr(digits, 2 * first + 1, 800) AS digits
  FROM (SELECT *, unnest(range(0, n_bytes, 200)) AS first FROM texts)
), places AS (
  SELECT doc_id, first + step AS place, first + step + 200 <= n_bytes AS is_whole,
    substr(digits, 2 * step + 1, 2) AS byte, md5_number(substr(digits, 2 * step + 1, 400)) AS string
  FROM (SELECT *, unnest(range(least(200, n_bytes - first))) AS step FROM parts)
), judged AS (
  SELECT *, is_whole AND count(*) OVER (PARTITION BY string) > 1 AS repeats FROM places
), covered AS (
  SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS removed FROM judged
), marked AS (
  SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
  sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM (SELECT doc_id, n_bytes FROM texts) LEFT JOIN marked USING (doc_id)
GROUP BY doc_id, n_bytes
