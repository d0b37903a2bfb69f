-- App launches that name a device, each once.
SELECT DISTINCT *, epoch_ms(ts)::DATE AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
FROM startup_log
WHERE mid <> ''
