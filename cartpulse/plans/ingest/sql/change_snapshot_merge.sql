-- uses: changed_rows
SELECT table_name, if(op = 'DELETE', old_row['id'], new_row['id']) AS row_id,
       seq AS last_seq, op AS last_op, map_keys(new_row) AS col_names, map_values(new_row) AS col_values
FROM changed_rows
WHERE table_name IN ('order_info', 'order_detail', 'user_info')
  AND op IN ('INSERT', 'UPDATE', 'DELETE') AND row_id <> ''
QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY seq DESC, row_index DESC) = 1
    AND op <> 'DELETE'
