-- uses: change_messages as parsed_messages, order_amount_stream
WITH outcomes AS (
    SELECT if(op = 'DELETE', old_row['id'], new_row['id']) AS id,
           if(op = 'DELETE', 'deleted', coalesce(nullif(new_row['order_status'], ''), 'unknown')) AS outcome
    FROM changed_rows
    WHERE table_name = 'order_info' AND op IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_index DESC) = 1
)
SELECT create_date, outcome, count(*) AS orders, coalesce(sum(total_amount), 0)::DECIMAL(26, 2) AS amount
FROM order_amount_stream JOIN outcomes USING (id)
GROUP BY ALL
