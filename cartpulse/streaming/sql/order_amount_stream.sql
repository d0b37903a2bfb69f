-- uses: order_messages as order_records, current_orders
SELECT id, province_id, consignee, order_comment, '*******' || substr(consignee_tel, 8) AS consignee_tel,
       order_status, payment_way, user_id, img_url, amount AS total_amount, expire_time, delivery_address,
       create_time, operate_time, tracking_no, parent_order_id, out_trade_no, trade_body, create_date, create_hour
FROM current_orders
