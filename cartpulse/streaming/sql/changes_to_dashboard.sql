-- uses: change_messages as parsed_messages, order_amount_stream, sale_detail_stream
WITH stored AS (
    SELECT create_date AS dt, id, total_amount FROM order_amount_stream
    UNION ALL BY NAME
    SELECT dt, order_detail_id, user_gender, user_age FROM sale_detail_stream
)
SELECT dt, count(id) AS orders, coalesce(sum(total_amount), 0)::DECIMAL(26, 2) AS order_amount,
       count(order_detail_id) AS sale_rows, count(*) FILTER (user_gender = 'M') AS male_rows,
       count(*) FILTER (user_gender = 'F') AS female_rows, count(order_detail_id) - count(user_age) AS unknown_age_rows
FROM stored
GROUP BY dt
