-- uses: changed_rows
-- The router's messages, ranked by entry and then by row.
SELECT struct_pack(entry := seq, row_index := row_index) AS seq,
       ts * 1000 AS sent_us,
       CASE WHEN table_name = 'order_info' AND op = 'INSERT' THEN 'order'
            WHEN table_name = 'order_detail' AND op = 'INSERT' THEN 'order_detail'
            WHEN table_name = 'user_info' AND op IN ('INSERT', 'UPDATE') THEN 'user' END AS topic,
       new_row AS fields
FROM changed_rows
WHERE topic IS NOT NULL AND cardinality(new_row) > 0
