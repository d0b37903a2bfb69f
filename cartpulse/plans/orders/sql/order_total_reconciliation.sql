-- uses: current_orders, current_lines
SELECT o.id AS order_id, o.amount AS total_amount, count(l.id) AS line_count,
       coalesce(sum(line_amount), 0)::DECIMAL(26, 2) AS lines_amount,
       (o.amount - lines_amount)::DECIMAL(26, 2) AS difference,
       CASE WHEN o.amount IS NULL THEN 'bad_total'
            WHEN line_count = 0 THEN 'no_lines'
            WHEN count(line_amount) < line_count THEN 'bad_line'
            WHEN difference <> 0 THEN 'mismatch'
            ELSE 'ok' END AS verdict
FROM current_orders o LEFT JOIN current_lines l ON l.order_id = o.id
GROUP BY o.id, o.amount
