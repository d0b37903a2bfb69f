-- uses: sales
-- Each token of each sale's title, with its count there and the statistics of the sale's day.
WITH tokenized AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(sku_name), '(\p{Han})', ' \1 ', 'g'), '[\pL\pN]+') AS tokens
    FROM sales
), measured AS (
    SELECT order_detail_id, dt, sku_id, tokens, len(tokens) AS length,
           count(*) OVER (PARTITION BY dt) AS day_rows, avg(len(tokens)) OVER (PARTITION BY dt) AS mean_length
    FROM tokenized
    WHERE len(tokens) > 0
), counted AS (
    SELECT *, count(*) AS frequency
    FROM (SELECT * EXCLUDE (tokens), unnest(tokens) AS token FROM measured)
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY dt, token) AS with_token,
       ln(1 + (day_rows - with_token + 0.5) / (with_token + 0.5)) AS idf
FROM counted
