-- uses: ordered_lines
WITH purchases AS (
    SELECT *, create_date - lag(create_date) OVER (PARTITION BY user_id, sku_id ORDER BY create_date) AS gap
    FROM (SELECT DISTINCT user_id, sku_id, create_date FROM ordered_lines WHERE user_id <> '' AND sku_id <> '')
)
SELECT sku_id, count(DISTINCT user_id) AS buyers, count(DISTINCT user_id) FILTER (gap > 0) AS repeat_buyers,
       repeat_buyers / buyers AS repeat_rate, avg(gap) AS mean_gap_days
FROM purchases
GROUP BY sku_id
