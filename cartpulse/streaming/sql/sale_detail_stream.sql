-- uses: order_messages as order_records, line_messages as line_records, user_messages as user_records, sales
SELECT * FROM sales
