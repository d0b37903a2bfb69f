-- uses: collected_logs
SELECT mid, ts, fields['uid'] AS uid, fields['evid'] AS evid, fields['itemid'] AS itemid
FROM collected_logs JOIN parsed_requests USING (request_id)
WHERE topic = 'event' AND mid <> ''
