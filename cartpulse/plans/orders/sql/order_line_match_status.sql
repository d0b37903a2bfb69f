-- uses: current_orders, current_lines
SELECT coalesce(o.id, l.order_id) AS order_id, l.id AS order_detail_id,
       CASE WHEN o.id IS NULL THEN 'line_only'
            WHEN l.id IS NULL THEN 'order_only'
            WHEN abs(l.ts - o.ts) <= 3600000 THEN 'matched'
            ELSE 'expired' END AS match_status,
       l.ts - o.ts AS gap_ms
FROM current_orders o FULL JOIN current_lines l ON l.order_id = o.id
