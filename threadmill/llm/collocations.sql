-- Each language's 2,000 best phrases of 2 to 4 words, found by counting every phrase of every document.
WITH pieces AS (
  SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
  FROM (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
      translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents)
), counts AS (
  SELECT lang, words[first : first + size - 1] AS phrase, count(*) AS f
  FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS first
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces))
  GROUP BY ALL HAVING f >= 30
), weakest AS (
  SELECT whole.lang, whole.phrase, whole.f AS a, head.f AS l, tail.f AS r,
    (2000000::HUGEINT * a // (l + r))::BIGINT AS score
  FROM (SELECT *, unnest(range(1, len(phrase))) AS k FROM counts) AS whole
  JOIN counts AS head ON head.lang = whole.lang AND head.phrase = whole.phrase[1 : k]
  JOIN counts AS tail ON tail.lang = whole.lang AND tail.phrase = whole.phrase[k + 1 :]
  QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, k) = 1
), around AS (
  SELECT lang, phrase[first : first + size - 1] AS phrase, max(f) AS longer
  FROM (
    SELECT *, unnest(range(1, len(phrase) - size + 2)) AS first
    FROM (SELECT *, unnest(range(2, len(phrase))) AS size FROM counts))
  GROUP BY ALL
), kept AS (
  SELECT lang, array_to_string(phrase, ' ') AS phrase, a, l, r, score
  FROM weakest LEFT JOIN around USING (lang, phrase) WHERE 100 * coalesce(longer, 0) < 80 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
  phrase, a, l, r, n, score
FROM kept JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
