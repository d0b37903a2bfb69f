-- uses: ordered_lines
WITH sold AS (
    SELECT create_date AS dt, coalesce(nullif(province_id, ''), 'unknown') AS province_id, sku_id,
           sum(units)::BIGINT AS units, sum(line_amount)::DECIMAL(26, 2) AS amount
    FROM ordered_lines
    WHERE sku_id <> '' AND line_amount IS NOT NULL
    GROUP BY ALL
)
SELECT dt, province_id,
       (row_number() OVER (PARTITION BY dt, province_id ORDER BY units DESC, amount DESC, sku_id))::INTEGER AS position,
       sku_id, units, amount
FROM sold
QUALIFY position <= 3
