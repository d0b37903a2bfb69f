-- In-app actions that name a device, each once.
SELECT DISTINCT * FROM event_log WHERE mid <> ''
