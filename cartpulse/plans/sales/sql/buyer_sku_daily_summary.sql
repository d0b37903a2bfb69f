-- uses: ordered_lines, current_users
SELECT create_date AS dt, user_id, sku_id, first(sku_name ORDER BY l.seq DESC) AS sku_name,
       u.gender AS user_gender, u.user_level, count(DISTINCT order_id) AS order_count,
       sum(units)::BIGINT AS units, sum(line_amount)::DECIMAL(26, 2) AS order_amount
FROM ordered_lines l LEFT JOIN current_users u ON u.id = l.user_id
WHERE user_id <> '' AND sku_id <> '' AND line_amount IS NOT NULL
GROUP BY ALL
