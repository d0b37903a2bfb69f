-- uses: current_orders
WITH buyers AS (
    SELECT user_id, ((SELECT max(create_date) FROM current_orders) - max(create_date))::INTEGER AS recency_days,
           count(*) AS frequency, coalesce(sum(amount), 0)::DECIMAL(26, 2) AS monetary
    FROM current_orders
    WHERE user_id <> ''
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
