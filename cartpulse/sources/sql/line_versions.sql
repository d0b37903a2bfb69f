-- uses: line_records
-- Order-line records with an id.
SELECT *,
       CASE WHEN regexp_full_match(order_price, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(trim(order_price) AS DECIMAL(16, 2)) END AS price,
       CASE WHEN regexp_full_match(sku_num, ' *[+-]?[0-9]+ *') THEN try_cast(sku_num AS INTEGER) END AS units,
       CASE WHEN units > 0 THEN price::DECIMAL(26, 2) * units END AS line_amount
FROM line_records
WHERE id <> ''
