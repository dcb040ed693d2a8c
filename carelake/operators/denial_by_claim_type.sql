WITH first AS (
    SELECT * FROM claims_raw QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingest_seq) = 1
)
SELECT claim_type, strftime(claim_date, '%Y-%m') AS month, count(claim_id) AS total_claims,
       count(*) FILTER (WHERE NOT approved) AS denial_count,
       CAST(round(CAST(count(*) FILTER (WHERE NOT approved) * 100 AS DECIMAL(18, 6)) / nullif(count(claim_id), 0), 2) AS DECIMAL(6, 2)) AS denial_rate_pct,
       CAST(coalesce(sum(claim_amount), 0) AS DECIMAL(22, 2)) AS total_billed,
       CAST(coalesce(sum(approved_amount), 0) AS DECIMAL(22, 2)) AS total_approved,
       CAST(coalesce(sum(claim_amount), 0) - coalesce(sum(approved_amount), 0) AS DECIMAL(23, 2)) AS revenue_gap
FROM first WHERE claim_date IS NOT NULL GROUP BY ALL
