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
),
fact_encounters AS (
    SELECT encounter_id, patient_id, admit_date, length_of_stay, readmitted_30d, discharge_disposition,
        department, cost_per_encounter, strftime(admit_date, '%Y-%m') AS month,
        length_of_stay >= 7 AS high_los
    FROM encounters_raw
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY ingest_seq) = 1
),
kpis AS (
    SELECT * FROM
    (SELECT CAST(count(*) AS BIGINT) AS total_patients,
        CAST((CAST((sign((CAST((count_if(is_chronic)) * 1 AS HUGEINT) * 10000)) * ((2 * abs((CAST((count_if(is_chronic)) * 1 AS HUGEINT) * 10000)) + (CAST((count(*)) AS HUGEINT) * 1)) // (2 * NULLIF((CAST((count(*)) AS HUGEINT) * 1), 0)))) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2)) AS DECIMAL(5,2)) AS chronic_patient_pct
     FROM dim_patients) p,
    (SELECT CAST(count(*) AS BIGINT) AS total_encounters,
        CAST((CAST((sign((CAST((sum(length_of_stay)) * 1 AS HUGEINT) * 100)) * ((2 * abs((CAST((sum(length_of_stay)) * 1 AS HUGEINT) * 100)) + (CAST((count(length_of_stay)) AS HUGEINT) * 1)) // (2 * NULLIF((CAST((count(length_of_stay)) AS HUGEINT) * 1), 0)))) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2)) AS DECIMAL(12,2)) AS avg_los,
        CAST((CAST((sign((CAST((sum(CAST(readmitted_30d AS INTEGER))) * 1 AS HUGEINT) * 10000)) * ((2 * abs((CAST((sum(CAST(readmitted_30d AS INTEGER))) * 1 AS HUGEINT) * 10000)) + (CAST((count(readmitted_30d)) AS HUGEINT) * 1)) // (2 * NULLIF((CAST((count(readmitted_30d)) AS HUGEINT) * 1), 0)))) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2)) AS DECIMAL(5,2)) AS readmission_rate,
        CAST((CAST((sign((CAST((sum(cost_per_encounter)) * 100 AS HUGEINT) * 100)) * ((2 * abs((CAST((sum(cost_per_encounter)) * 100 AS HUGEINT) * 100)) + (CAST((count(cost_per_encounter)) AS HUGEINT) * 100)) // (2 * NULLIF((CAST((count(cost_per_encounter)) AS HUGEINT) * 100), 0)))) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2)) AS DECIMAL(12,2)) AS avg_cost_encounter
     FROM fact_encounters) e,
    (SELECT CAST(count(*) AS BIGINT) AS total_claims,
        CAST(coalesce(sum(claim_amount), 0) AS DECIMAL(22,2)) AS total_billed,
        CAST(coalesce(sum(approved_amount), 0) AS DECIMAL(22,2)) AS total_approved,
        CAST((CAST((sign((CAST((count_if(NOT approved)) * 1 AS HUGEINT) * 10000)) * ((2 * abs((CAST((count_if(NOT approved)) * 1 AS HUGEINT) * 10000)) + (CAST((count(approved)) AS HUGEINT) * 1)) // (2 * NULLIF((CAST((count(approved)) AS HUGEINT) * 1), 0)))) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2)) AS DECIMAL(5,2)) AS denial_rate,
        CAST((CAST((sign((CAST((coalesce(sum(claim_amount), 0)) * 100 AS HUGEINT) * 100)) * ((2 * abs((CAST((coalesce(sum(claim_amount), 0)) * 100 AS HUGEINT) * 100)) + (CAST((1000000) AS HUGEINT) * 100)) // (2 * NULLIF((CAST((1000000) AS HUGEINT) * 100), 0)))) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2)) AS DECIMAL(18,2)) AS total_billed_m,
        CAST((CAST((sign((CAST((coalesce(sum(approved_amount), 0)) * 100 AS HUGEINT) * 100)) * ((2 * abs((CAST((coalesce(sum(approved_amount), 0)) * 100 AS HUGEINT) * 100)) + (CAST((1000000) AS HUGEINT) * 100)) // (2 * NULLIF((CAST((1000000) AS HUGEINT) * 100), 0)))) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2)) AS DECIMAL(18,2)) AS total_approved_m
     FROM fact_claims) c
)
SELECT total_patients, total_encounters, total_claims, avg_los, readmission_rate, avg_cost_encounter,
    total_billed, total_approved, denial_rate, chronic_patient_pct
FROM kpis
