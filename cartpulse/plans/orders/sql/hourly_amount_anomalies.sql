-- uses: hourly_totals
WITH hours AS (
    SELECT DISTINCT create_date, printf('%02d', unnest(range(24))) AS create_hour
    FROM hourly_totals
    WHERE create_date >= (SELECT min(create_date) + 7 FROM hourly_totals)
), history AS (
    SELECT h.create_date, h.create_hour, list(coalesce(t.amount, 0) ORDER BY days_ago) AS amounts
    FROM (SELECT *, unnest(range(8))::INTEGER AS days_ago FROM hours) h
    LEFT JOIN hourly_totals t ON t.create_date = h.create_date - days_ago AND t.create_hour = h.create_hour
    GROUP BY h.create_date, h.create_hour
), based AS (
    SELECT *, amounts[1] AS amount, list_sort(amounts[2:])[4] AS baseline FROM history
)
SELECT create_date, create_hour, amount, baseline,
       list_sort(list_transform(amounts[2:], lambda past: abs(past - baseline)))[4]::DECIMAL(26, 2) AS spread,
       CASE WHEN spread > 0 AND amount - baseline > 5 * spread THEN 'high'
            WHEN spread > 0 AND baseline - amount > 5 * spread THEN 'low'
            ELSE 'normal' END AS verdict
FROM based
