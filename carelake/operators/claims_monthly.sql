WITH fact_claims AS (
    SELECT claim_id, patient_id, claim_type, claim_amount, approved_amount, approved, claim_date,
        strftime(claim_date, '%Y-%m') AS month, diagnosis_code,
        CAST(CASE WHEN approved THEN 0 WHEN NOT approved THEN 1 END AS SMALLINT) AS denial_rate,
        approved_amount AS net_amount
    FROM claims_raw
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingest_seq) = 1
),
claims_month AS (
    SELECT month, count(claim_id) AS total_claims,
        coalesce(sum(claim_amount), 0) AS total_billed,
        coalesce(sum(approved_amount), 0) AS total_approved,
        coalesce(sum(denial_rate), 0) AS denial_count
    FROM fact_claims WHERE month IS NOT NULL GROUP BY month
)
SELECT month, CAST(total_claims AS BIGINT) AS total_claims,
    CAST(total_billed AS DECIMAL(22,2)) AS total_billed,
    CAST(total_approved AS DECIMAL(22,2)) AS total_approved,
    CAST(denial_count AS BIGINT) AS denial_count
FROM claims_month ORDER BY month
