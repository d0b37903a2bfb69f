-- uses: order_versions, line_versions, current_users
SELECT l.id AS order_detail_id, o.id AS order_id, o.order_status, o.create_time, o.user_id, l.sku_id,
       u.gender AS user_gender, trunc((o.create_date - u.born) / 365)::INTEGER AS user_age, u.user_level,
       l.price AS sku_price, l.sku_name, o.create_date AS dt
FROM line_versions l
JOIN order_versions o ON o.id = l.order_id AND abs(o.sent_us - l.sent_us) <= 3600000000
LEFT JOIN current_users u ON u.id = o.user_id
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY l.seq DESC, o.seq DESC) = 1
