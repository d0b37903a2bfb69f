-- uses: changed_rows
WITH moves AS (
    SELECT epoch_ms(ts)::DATE AS change_date, nullif(new_row['id'], '') AS id,
           old_row['order_status'] AS from_status, new_row['order_status'] AS to_status,
           new_row['create_time'] AS create_time,
           ts - epoch_ms(CASE WHEN strftime(try_cast(create_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = create_time
            THEN try_cast(create_time AS TIMESTAMP) END) AS age
    FROM changed_rows
    WHERE table_name = 'order_info' AND op = 'UPDATE'
)
SELECT change_date, from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS orders,
       quantile_disc(age, 0.5) AS median_age_ms, max(age) AS max_age_ms
FROM moves
WHERE from_status <> '' AND to_status <> '' AND from_status <> to_status
GROUP BY ALL
