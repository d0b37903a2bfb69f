-- uses: collected_actions as actions, coupon_alerts
WITH happenings AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS log_date, coalesce(topic, 'rejected') AS kind, mid
    FROM parsed_requests LEFT JOIN collected_logs USING (request_id)
    UNION ALL
    SELECT epoch_ms(ts)::DATE, 'alert', mid FROM coupon_alerts
)
SELECT log_date, count(*) FILTER (kind <> 'alert') AS requests, count(*) FILTER (kind = 'rejected') AS rejected,
       count(*) FILTER (kind = 'startup') AS launches, count(*) FILTER (kind = 'event') AS actions,
       count(DISTINCT mid) FILTER (kind = 'startup' AND mid <> '') AS dau, count(*) FILTER (kind = 'alert') AS alerts
FROM happenings
GROUP BY log_date
