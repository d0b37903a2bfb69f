-- uses: current_orders
SELECT create_date, coalesce(nullif(province_id, ''), 'unknown') AS province_id, count(*) AS orders,
       count(DISTINCT nullif(user_id, '')) AS buyers, coalesce(sum(amount), 0)::DECIMAL(26, 2) AS amount,
       round(1000 * count(*) / sum(count(*)) OVER (PARTITION BY create_date)) / 10 AS orders_pct
FROM current_orders
GROUP BY 1, 2
