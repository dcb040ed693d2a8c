WITH fact_claims AS (
    SELECT claim_id, patient_id, claim_type, claim_amount, approved_amount, approved, claim_date,
        strftime(claim_date, '%Y-%m') AS month, diagnosis_code,
        CAST(CASE WHEN approved THEN 0 WHEN NOT approved THEN 1 END AS SMALLINT) AS denial_rate,
        approved_amount AS net_amount
    FROM claims_raw
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingest_seq) = 1
)
SELECT CAST((CAST((sign((CAST((coalesce(sum(denial_rate), 0)) * 1 AS HUGEINT) * 10000)) * ((2 * abs((CAST((coalesce(sum(denial_rate), 0)) * 1 AS HUGEINT) * 10000)) + (CAST((count(*)) AS HUGEINT) * 1)) // (2 * NULLIF((CAST((count(*)) AS HUGEINT) * 1), 0)))) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2)) AS DECIMAL(5,2)) AS denial_rate_pct
FROM fact_claims
