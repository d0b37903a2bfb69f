-- uses: current_orders, current_users
SELECT o.id AS order_id, o.user_id, v.ts AS version_ts, v.user_level, v.gender AS user_gender,
       trunc((o.create_date - v.born) / 365)::INTEGER AS user_age, u.user_level AS current_level
FROM current_orders o
LEFT JOIN user_versions v ON v.id = o.user_id AND v.ts <= epoch_ms(o.created)
LEFT JOIN current_users u ON u.id = o.user_id
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY v.ts DESC, v.seq DESC) = 1
