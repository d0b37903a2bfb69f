WITH split AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
positions AS (SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word FROM split),
passages AS (
  SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS n
  FROM positions
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
repeats AS (
  SELECT doc_id, place FROM passages WHERE n = 35 QUALIFY count(*) OVER (PARTITION BY passage) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place FROM repeats),
kept AS (
  SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
  FROM positions ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
  sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
