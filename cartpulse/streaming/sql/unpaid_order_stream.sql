-- uses: changed_rows
WITH changes AS (
    SELECT *, new_row['id'] AS order_id, new_row['order_status'] AS status,
           new_row['expire_time'] AS expires, new_row['total_amount'] AS amount
    FROM changed_rows
    WHERE table_name = 'order_info' AND order_id <> ''
), inserts AS (
    SELECT * FROM changes WHERE op = 'INSERT' QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq, row_index) = 1
), payments AS (
    SELECT order_id, min(ts) AS paid_ts FROM changes WHERE op = 'UPDATE' AND status = 'paid' GROUP BY order_id
)
SELECT order_id, new_row['user_id'] AS user_id,
       CASE WHEN regexp_full_match(amount, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(trim(amount) AS DECIMAL(16, 2)) END AS total_amount,
       epoch_ms(CASE WHEN strftime(try_cast(expires AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = expires
            THEN try_cast(expires AS TIMESTAMP) END) AS deadline_ts,
       paid_ts
FROM inserts LEFT JOIN payments USING (order_id)
WHERE status = 'created' AND coalesce(paid_ts > deadline_ts, true) AND deadline_ts < (SELECT max(ts) FROM change_entries)
