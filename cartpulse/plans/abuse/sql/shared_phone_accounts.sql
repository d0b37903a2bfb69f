-- uses: current_orders
SELECT min(id) AS first_order_id, '*******' || right(phone, 4) AS masked_tel, count(DISTINCT user_id) AS accounts,
       count(*) AS orders, coalesce(sum(amount), 0)::DECIMAL(26, 2) AS amount
FROM (SELECT *, regexp_replace(consignee_tel, '[^0-9]', '', 'g') AS phone FROM current_orders)
WHERE length(phone) = 11 AND user_id <> ''
GROUP BY phone
HAVING accounts >= 3
