-- uses: change_messages
-- What the router publishes, apart from the text of the message.
SELECT seq.entry AS seq, seq.row_index AS row_index, topic, sent_us // 1000 AS ts,
       map_keys(fields) AS col_names, map_values(fields) AS col_values
FROM change_messages
