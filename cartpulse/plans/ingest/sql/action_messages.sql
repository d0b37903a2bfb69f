-- uses: log_messages
SELECT * FROM log_messages WHERE topic = 'event'
