-- Each changed row of the shop's database once, with its images as maps sorted by name.
WITH elements AS (
    SELECT seq, ts, table_name, op, generate_subscripts(row_data, 1) - 1 AS row_index, unnest(row_data) AS images
    FROM (SELECT DISTINCT * FROM change_entries)
    WHERE entry_type = 'ROWDATA' AND db_name = 'shop'
)
SELECT seq, row_index::INTEGER AS row_index, ts, table_name, op,
       map_from_entries(list_sort(list_filter(coalesce(images.before_cols, []), lambda cell, i:
           cell.col_name IS NOT NULL
           AND len(list_filter(images.before_cols[i + 1:], lambda later: later.col_name = cell.col_name)) = 0))) AS old_row,
       map_from_entries(list_sort(list_filter(coalesce(images.after_cols, []), lambda cell, i:
           cell.col_name IS NOT NULL
           AND len(list_filter(images.after_cols[i + 1:], lambda later: later.col_name = cell.col_name)) = 0))) AS new_row
FROM elements
