WITH fact_claims AS (
    SELECT claim_id, patient_id, claim_type, claim_amount, approved_amount, approved, claim_date,
        strftime(claim_date, '%Y-%m') AS month, diagnosis_code,
        CAST(CASE WHEN approved THEN 0 WHEN NOT approved THEN 1 END AS SMALLINT) AS denial_rate,
        approved_amount AS net_amount
    FROM claims_raw
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingest_seq) = 1
)
SELECT diagnosis_code,
    CAST(count(*) AS BIGINT) AS claim_count,
    CAST((CAST((sign((CAST((sum(claim_amount)) * 100 AS HUGEINT) * 100)) * ((2 * abs((CAST((sum(claim_amount)) * 100 AS HUGEINT) * 100)) + (CAST((count(claim_amount)) AS HUGEINT) * 100)) // (2 * NULLIF((CAST((count(claim_amount)) AS HUGEINT) * 100), 0)))) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2)) AS DECIMAL(12,2)) AS avg_amount
FROM fact_claims
GROUP BY diagnosis_code
ORDER BY claim_count DESC, diagnosis_code ASC NULLS LAST
LIMIT 10
