-- uses: claim_links
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY mid) AS size FROM claim_links QUALIFY size >= 3
)
SELECT a.mid, b.mid AS other_mid, count(*) AS shared_accounts, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.uid = b.uid AND a.mid < b.mid
GROUP BY a.mid, b.mid, a.size, b.size
HAVING jaccard >= 0.5
