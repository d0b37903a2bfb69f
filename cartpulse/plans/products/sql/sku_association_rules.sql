-- uses: current_lines
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY sku_id) AS support
    FROM (SELECT DISTINCT order_id, sku_id FROM current_lines WHERE order_id <> '' AND sku_id <> '')
)
SELECT a.sku_id, b.sku_id AS other_sku_id, count(*) AS baskets, count(*) / a.support AS confidence,
       confidence / (b.support / (SELECT count(DISTINCT order_id) FROM items)) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id
GROUP BY a.sku_id, b.sku_id, a.support, b.support
HAVING baskets >= 3
