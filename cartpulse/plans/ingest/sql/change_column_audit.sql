-- uses: changed_rows
WITH cells AS (
    SELECT *, unnest(list_distinct(map_keys(old_row) || map_keys(new_row))) AS col_name
    FROM changed_rows
    WHERE op = 'UPDATE' AND table_name <> ''
)
SELECT table_name, epoch_ms(ts)::DATE AS change_date, col_name, count(*) AS updates,
       count(*) FILTER (old_row[col_name] IS DISTINCT FROM new_row[col_name]) AS changed,
       count(*) FILTER (coalesce(old_row[col_name], '') = '' AND new_row[col_name] <> '') AS filled,
       count(*) FILTER (coalesce(new_row[col_name], '') = '' AND old_row[col_name] <> '') AS cleared
FROM cells
GROUP BY ALL
