-- uses: coupon_alerts, current_orders
SELECT o.id AS order_id, o.user_id, o.amount AS total_amount, count(*) AS alerts, count(DISTINCT mid) AS devices,
       min(a.ts) AS first_alert_ts
FROM current_orders o
JOIN (SELECT mid, ts, unnest(uids) AS uid FROM coupon_alerts) a
  ON a.uid = o.user_id AND epoch_ms(o.created) BETWEEN a.ts - 300000 AND a.ts + 86400000
GROUP BY ALL
