SELECT DISTINCT mid, uid FROM event_log WHERE evid = 'coupon' AND mid <> '' AND uid <> ''
