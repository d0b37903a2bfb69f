-- uses: parsed_messages
SELECT seq, sent_us,
       fields['id'] AS id, fields['order_id'] AS order_id,
       fields['sku_name'] AS sku_name, fields['sku_id'] AS sku_id,
       fields['order_price'] AS order_price, fields['sku_num'] AS sku_num
FROM parsed_messages
WHERE topic = 'order_detail'
