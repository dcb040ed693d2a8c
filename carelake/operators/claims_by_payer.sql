WITH dim_patients AS (
    SELECT patient_id, age, gender, primary_condition, payer_type, enrollment_date,
        CASE
            WHEN age > 0 AND age <= 30 THEN '18-30'
            WHEN age > 30 AND age <= 45 THEN '31-45'
            WHEN age > 45 AND age <= 60 THEN '46-60'
            WHEN age > 60 AND age <= 75 THEN '61-75'
            WHEN age > 75 AND age <= 120 THEN '75+'
        END AS age_group,
        coalesce(primary_condition IN ('Diabetes', 'Hypertension', 'CHF', 'COPD'), false) AS is_chronic
    FROM patients_raw
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingest_seq) = 1
),
fact_claims AS (
    SELECT claim_id, patient_id, claim_type, claim_amount, approved_amount, approved, claim_date,
        strftime(claim_date, '%Y-%m') AS month, diagnosis_code,
        CAST(CASE WHEN approved THEN 0 WHEN NOT approved THEN 1 END AS SMALLINT) AS denial_rate,
        approved_amount AS net_amount
    FROM claims_raw
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingest_seq) = 1
)
SELECT payer_type, total_claims, total_billed, total_approved, denial_rate,
    CAST(total_billed AS DOUBLE) / 1e6 AS billed_m,
    CAST(total_approved AS DOUBLE) / 1e6 AS approved_m
FROM (
    SELECT p.payer_type,
        CAST(count(c.claim_id) AS BIGINT) AS total_claims,
        CAST(coalesce(sum(c.claim_amount), 0) AS DECIMAL(22,2)) AS total_billed,
        CAST(coalesce(sum(c.approved_amount), 0) AS DECIMAL(22,2)) AS total_approved,
        (CAST(count_if(NOT c.approved) AS DOUBLE) * 100.0) / NULLIF(count(c.approved), 0) AS denial_rate
    FROM fact_claims c JOIN dim_patients p ON c.patient_id = p.patient_id
    WHERE p.payer_type IS NOT NULL
    GROUP BY p.payer_type
)
ORDER BY total_billed DESC, payer_type
