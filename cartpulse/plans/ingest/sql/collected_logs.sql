-- uses: parsed_requests
-- What the collector publishes, apart from the text of the message.
SELECT request_id,
       CASE WHEN fields['type'] = 'startup' THEN 'startup' ELSE 'event' END AS topic,
       epoch_ms(epoch_us(received_at) // 1000)::DATE AS log_date,
       epoch_us(received_at) // 1000 AS ts,
       fields['mid'] AS mid,
       (1 + len(list_filter(map_entries(fields), lambda f: f.key <> 'ts' AND f.value IS NOT NULL)))::INTEGER
           AS field_count
FROM parsed_requests
WHERE fields IS NOT NULL
