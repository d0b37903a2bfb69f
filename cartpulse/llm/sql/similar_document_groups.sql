WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents),
positions AS (
  SELECT doc_id, len(words) AS n, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word
  FROM split),
shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
  FROM positions QUALIFY place <= greatest(n - 4, 1)),
sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
  SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
  SELECT src, dst FROM common JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
  WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)),
reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, dst FROM reached JOIN links ON other = src)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
