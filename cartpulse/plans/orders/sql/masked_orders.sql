-- uses: current_orders
-- The exported orders, apart from the text of the record.
SELECT id, left(consignee_tel, 4) || '*******' AS consignee_tel, create_date, create_hour, amount AS total_amount
FROM current_orders
