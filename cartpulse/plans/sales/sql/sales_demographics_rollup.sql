-- uses: sales
WITH labelled AS (
    SELECT coalesce(nullif(sku_id, ''), 'unknown') AS sku_id, nullif(user_id, '') AS buyer,
           CASE WHEN user_gender IN ('M', 'F') THEN user_gender ELSE 'unknown' END AS gender,
           CASE WHEN user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN 'under_20'
                WHEN user_age < 30 THEN '20_to_29' ELSE '30_plus' END AS age_band
    FROM sales
), levels AS (
    SELECT sku_id, gender, age_band, count(*) AS sale_rows, count(DISTINCT buyer) AS buyers
    FROM labelled
    GROUP BY ROLLUP (sku_id, gender, age_band)
    HAVING count(*) > 0
)
SELECT l.*, round(1000 * l.sale_rows / product.sale_rows) / 10 AS share_pct
FROM levels l JOIN levels product ON product.sku_id IS NOT DISTINCT FROM l.sku_id AND product.gender IS NULL
