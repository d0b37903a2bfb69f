-- uses: order_records
-- Order records with an id and a real creation time.
SELECT *,
       CASE WHEN strftime(try_cast(create_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = create_time
            THEN try_cast(create_time AS TIMESTAMP) END AS created,
       created::DATE AS create_date,
       strftime(created, '%H') AS create_hour,
       CASE WHEN regexp_full_match(total_amount, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(trim(total_amount) AS DECIMAL(16, 2)) END AS amount
FROM order_records
WHERE id <> '' AND created IS NOT NULL
