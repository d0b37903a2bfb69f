-- uses: parsed_messages
SELECT seq, sent_us,
       fields['id'] AS id, fields['province_id'] AS province_id,
       fields['consignee'] AS consignee, fields['order_comment'] AS order_comment,
       fields['consignee_tel'] AS consignee_tel, fields['order_status'] AS order_status,
       fields['payment_way'] AS payment_way, fields['user_id'] AS user_id,
       fields['img_url'] AS img_url, fields['total_amount'] AS total_amount,
       fields['expire_time'] AS expire_time, fields['delivery_address'] AS delivery_address,
       fields['create_time'] AS create_time, fields['operate_time'] AS operate_time,
       fields['tracking_no'] AS tracking_no, fields['parent_order_id'] AS parent_order_id,
       fields['out_trade_no'] AS out_trade_no, fields['trade_body'] AS trade_body
FROM parsed_messages
WHERE topic = 'order'
