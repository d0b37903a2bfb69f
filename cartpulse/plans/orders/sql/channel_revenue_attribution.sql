-- uses: current_orders, launches
WITH credited AS (
    SELECT o.*, if(l.seq IS NULL, 'none', coalesce(nullif(l.ch, ''), 'unknown')) AS ch
    FROM current_orders o
    LEFT JOIN launches l ON l.uid = nullif(o.user_id, '') AND epoch_ms(o.created) - l.ts BETWEEN 0 AND 86400000
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY l.ts DESC, l.seq DESC) = 1
)
SELECT create_date, ch, count(*) AS orders, count(DISTINCT nullif(user_id, '')) AS buyers,
       coalesce(sum(amount), 0)::DECIMAL(26, 2) AS amount
FROM credited
GROUP BY ALL
