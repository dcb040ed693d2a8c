WITH dim_patients AS (
    SELECT patient_id, payer_type,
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
services AS (
    SELECT * FROM (
        SELECT patient_id, 1 AS claim, 0 AS stay, approved, false AS readmitted, claim_amount AS billed, approved_amount AS paid,
            0 AS days, 0 AS cost, claim_date AS day
        FROM claims_raw QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingest_seq) = 1
    )
    UNION ALL
    SELECT * FROM (
        SELECT patient_id, 0, 1, NULL, readmitted_30d, 0, 0, length_of_stay, cost_per_encounter, admit_date
        FROM encounters_raw QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY ingest_seq) = 1
    )
)
SELECT p.patient_id, p.payer_type, p.age_group, p.is_chronic,
    coalesce(sum(claim), 0) AS total_claims, count(*) FILTER (NOT approved) AS denial_count,
    coalesce(sum(billed), 0) AS total_billed, coalesce(sum(paid), 0) AS total_approved,
    coalesce(sum(stay), 0) AS total_encounters, count(*) FILTER (readmitted) AS readmission_count,
    coalesce(sum(days), 0) AS total_stay_days, coalesce(sum(cost), 0) AS total_cost,
    min(day) AS first_service, max(day) AS last_service
FROM dim_patients p LEFT JOIN services s ON s.patient_id = p.patient_id
GROUP BY ALL
