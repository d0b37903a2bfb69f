WITH texts AS (
  SELECT false AS is_item, doc_id AS id, text FROM documents
  UNION ALL SELECT true, item_id, text FROM benchmark),
split AS (SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS words FROM texts),
positions AS (
  SELECT is_item, id, len(words) AS n, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word
  FROM split),
shingles AS (
  SELECT DISTINCT is_item, id, string_agg(word, ' ') OVER (
    PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
  FROM positions QUALIFY place <= n - 4),
wanted AS (SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item)
SELECT found.id AS doc_id, wanted.id AS item_id, count(*) / size AS containment
FROM wanted JOIN shingles found USING (shingle)
WHERE NOT is_item
GROUP BY found.id, wanted.id, size
HAVING 100 * count(*) >= 80 * size
