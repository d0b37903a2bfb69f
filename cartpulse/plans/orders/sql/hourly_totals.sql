-- uses: current_orders
SELECT create_date, create_hour, count(*) AS orders, coalesce(sum(amount), 0)::DECIMAL(26, 2) AS amount,
       count(*) - count(current_orders.amount) AS unpriced_orders
FROM current_orders
GROUP BY create_date, create_hour
