-- uses: parsed_messages
-- Launch and action messages with a device and a valid time.
SELECT seq, topic, fields['type'] AS log_type,
       fields['mid'] AS mid, fields['uid'] AS uid,
       fields['appid'] AS appid, fields['area'] AS area,
       fields['os'] AS os, fields['ch'] AS ch,
       fields['vs'] AS vs, fields['evid'] AS evid,
       fields['itemid'] AS itemid,
       CASE WHEN regexp_full_match(fields['ts'], ' *[+-]?[0-9]+ *') THEN try_cast(fields['ts'] AS BIGINT) END AS ts
FROM parsed_messages
WHERE mid <> '' AND ts BETWEEN 0 AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
