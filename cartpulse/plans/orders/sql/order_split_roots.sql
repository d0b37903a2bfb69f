-- uses: current_orders
WITH RECURSIVE family AS (
    SELECT id, id AS root_id, 0 AS depth, amount
    FROM current_orders
    WHERE coalesce(parent_order_id, '') NOT IN (SELECT id FROM current_orders)
    UNION ALL
    SELECT o.id, f.root_id, f.depth + 1, o.amount FROM family f JOIN current_orders o ON o.parent_order_id = f.id
), totals AS (
    SELECT root_id, count(*) AS family_orders, coalesce(sum(amount), 0)::DECIMAL(26, 2) AS family_amount
    FROM family
    GROUP BY root_id
)
SELECT id AS order_id, root_id, depth, family_orders, family_amount
FROM current_orders LEFT JOIN family USING (id) LEFT JOIN totals USING (root_id)
