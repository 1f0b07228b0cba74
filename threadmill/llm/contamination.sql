-- The words of each document that lie in a window of a benchmark item, found by comparing every position.
WITH texts AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
  SELECT id AS item_id, least(len(words), 13) AS size,
    unnest([array_to_string(words[first : first + 12], ' ') FOR first IN range(1, greatest(len(words) - 11, 2))]) AS gram
  FROM texts WHERE is_item AND len(words) > 0
), grams AS (
  SELECT id AS doc_id, unnest(range(1, len(words) - size + 2)) AS first,
    unnest([array_to_string(words[place : place + size - 1], ' ') FOR place IN range(1, len(words) - size + 2)]) AS gram
  FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM texts WHERE NOT is_item)
), hits AS (
  SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + size)) AS place
  FROM grams JOIN windows USING (gram)
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
  sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
  n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
GROUP BY id, len(words)
