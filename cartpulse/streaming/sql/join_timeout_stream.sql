-- uses: order_versions, line_versions
WITH pairs AS (
    SELECT o.id AS order_id, l.id AS line_id
    FROM order_versions o JOIN line_versions l ON l.order_id = o.id AND abs(l.ts - o.ts) <= 3600000
), alone AS (
    SELECT 'order' AS side, id, id AS order_id, ts, seq FROM order_versions WHERE id NOT IN (SELECT order_id FROM pairs)
    UNION ALL
    SELECT 'line', id, order_id, ts, seq FROM line_versions WHERE id NOT IN (SELECT line_id FROM pairs)
)
SELECT side, id, order_id, ts, ts + 3600000 AS expired_ts
FROM alone
QUALIFY row_number() OVER (PARTITION BY side, id ORDER BY seq DESC) = 1
