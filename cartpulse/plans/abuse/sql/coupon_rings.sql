-- uses: claim_links
WITH RECURSIVE reach AS (
    SELECT DISTINCT mid, mid AS other FROM claim_links
    UNION
    SELECT r.mid, b.mid FROM reach r JOIN claim_links a ON a.mid = r.other JOIN claim_links b ON b.uid = a.uid
), devices AS (
    SELECT mid, min(other) AS ring_id FROM reach GROUP BY mid
), members AS (
    SELECT 'device' AS node_type, mid AS node_id, ring_id FROM devices
    UNION
    SELECT 'account', uid, ring_id FROM devices JOIN claim_links USING (mid)
)
SELECT *, count(*) FILTER (node_type = 'device') OVER (PARTITION BY ring_id) AS ring_devices,
       count(*) FILTER (node_type = 'account') OVER (PARTITION BY ring_id) AS ring_accounts
FROM members
