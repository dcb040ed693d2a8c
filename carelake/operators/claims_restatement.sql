WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY ingest_seq) AS from_first,
        row_number() OVER (PARTITION BY claim_id ORDER BY ingest_seq DESC) AS from_last
    FROM claims_raw WHERE claim_id IS NOT NULL
)
SELECT strftime(f.claim_date, '%Y-%m') AS month, count(*) AS total_claims,
    count(*) FILTER (NOT f.approved) AS first_denials,
    count(*) FILTER (NOT l.approved) AS final_denials,
    count(*) FILTER (NOT f.approved AND l.approved) AS overturned_denials,
    count(*) FILTER (f.approved AND NOT l.approved) AS reversed_approvals,
    coalesce(sum(f.approved_amount), 0) AS first_approved,
    coalesce(sum(l.approved_amount), 0) AS final_approved,
    coalesce(sum(l.approved_amount), 0) - coalesce(sum(f.approved_amount), 0) AS approved_change
FROM ranked f JOIN ranked l ON f.claim_id = l.claim_id AND f.from_first = 1 AND l.from_last = 1
WHERE f.claim_date IS NOT NULL
GROUP BY 1
