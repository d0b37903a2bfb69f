-- uses: device_days, current_orders
WITH days AS (
    SELECT log_date AS report_date FROM device_days UNION SELECT create_date FROM current_orders
)
SELECT report_date, 'dau' AS metric_id, 'Daily active devices' AS label,
       (SELECT count(*) FROM device_days WHERE log_date = report_date)::DECIMAL(26, 2) AS value
FROM days
UNION ALL
SELECT report_date, 'new_mid', 'New devices',
       (SELECT count(DISTINCT mid) FROM device_days WHERE first_date = report_date)::DECIMAL(26, 2)
FROM days
UNION ALL
SELECT report_date, 'order_amount', 'Order amount',
       (SELECT coalesce(sum(amount), 0) FROM current_orders WHERE create_date = report_date)::DECIMAL(26, 2)
FROM days
