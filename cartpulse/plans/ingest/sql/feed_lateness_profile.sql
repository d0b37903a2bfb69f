WITH feeds AS (
    SELECT 'startup_log' AS feed, seq, ts, arrived_at FROM startup_log
    UNION ALL SELECT 'event_log', seq, ts, arrived_at FROM event_log
    UNION ALL SELECT 'order_info', seq, ts, arrived_at FROM order_info
    UNION ALL SELECT 'order_detail', seq, ts, arrived_at FROM order_detail
    UNION ALL SELECT 'user_info', seq, ts, arrived_at FROM user_info
), messages AS (
    SELECT feed, seq, ts, min(epoch_us(arrived_at)) // 1000 - ts AS delay, count(*) AS copies,
           max(ts) OVER (PARTITION BY feed ORDER BY seq) - ts AS behind
    FROM feeds
    GROUP BY feed, seq, ts
)
SELECT feed, epoch_ms(ts)::DATE AS feed_date, count(*) AS messages, sum(copies - 1)::BIGINT AS redeliveries,
       count(*) FILTER (delay > 5000) AS over_5s,
       count(*) FILTER (delay > 300000) AS over_300s,
       count(*) FILTER (delay > 3600000) AS over_3600s,
       max(delay) AS max_delay_ms, count(*) FILTER (behind > 0) AS out_of_order, max(behind) AS max_behind_ms
FROM messages
GROUP BY ALL
