-- uses: current_orders, current_lines
SELECT l.*, o.user_id, o.province_id, o.create_date, epoch_ms(o.created) AS created_ms
FROM current_lines l JOIN current_orders o ON o.id = l.order_id
