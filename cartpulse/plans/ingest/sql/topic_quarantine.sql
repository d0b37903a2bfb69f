-- uses: log_messages, order_messages as order_records, line_messages as line_records, user_messages as user_records, order_versions, line_versions, user_versions
WITH checked AS (
    SELECT seq, topic, payload,
       CASE WHEN topic NOT IN ('startup', 'event', 'order', 'order_detail', 'user') THEN 'unknown_topic'
            WHEN fields IS NULL THEN 'not_json_object'
            WHEN coalesce(fields[if(topic IN ('startup', 'event'), 'mid', 'id')], '') = '' THEN 'missing_key'
            WHEN topic IN ('startup', 'event') AND seq NOT IN (SELECT seq FROM log_messages) THEN 'bad_time'
            WHEN topic = 'order' AND seq NOT IN (SELECT seq FROM order_versions) THEN 'bad_time'
            WHEN seq IN (SELECT seq FROM order_versions WHERE amount IS NULL
                         UNION SELECT seq FROM line_versions WHERE price IS NULL
                         UNION SELECT seq FROM user_versions WHERE born IS NULL) THEN 'bad_value' END AS reason
    FROM parsed_messages
)
SELECT seq, topic, reason, reason <> 'bad_value' AS rejected, payload FROM checked WHERE reason IS NOT NULL
