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
)
SELECT 'dim_patients' AS table_name, 'patient_id' AS column_name, CAST(10 AS INTEGER) AS max_length, CAST(count_if(length(patient_id) > 10) AS BIGINT) AS violations FROM dim_patients
UNION ALL
SELECT 'dim_patients' AS table_name, 'gender' AS column_name, CAST(10 AS INTEGER) AS max_length, CAST(count_if(length(gender) > 10) AS BIGINT) AS violations FROM dim_patients
UNION ALL
SELECT 'dim_patients' AS table_name, 'primary_condition' AS column_name, CAST(50 AS INTEGER) AS max_length, CAST(count_if(length(primary_condition) > 50) AS BIGINT) AS violations FROM dim_patients
UNION ALL
SELECT 'dim_patients' AS table_name, 'payer_type' AS column_name, CAST(30 AS INTEGER) AS max_length, CAST(count_if(length(payer_type) > 30) AS BIGINT) AS violations FROM dim_patients
UNION ALL
SELECT 'dim_patients' AS table_name, 'age_group' AS column_name, CAST(10 AS INTEGER) AS max_length, CAST(count_if(length(age_group) > 10) AS BIGINT) AS violations FROM dim_patients
UNION ALL
SELECT 'fact_claims' AS table_name, 'claim_id' AS column_name, CAST(12 AS INTEGER) AS max_length, CAST(count_if(length(claim_id) > 12) AS BIGINT) AS violations FROM fact_claims
UNION ALL
SELECT 'fact_claims' AS table_name, 'patient_id' AS column_name, CAST(10 AS INTEGER) AS max_length, CAST(count_if(length(patient_id) > 10) AS BIGINT) AS violations FROM fact_claims
UNION ALL
SELECT 'fact_claims' AS table_name, 'claim_type' AS column_name, CAST(20 AS INTEGER) AS max_length, CAST(count_if(length(claim_type) > 20) AS BIGINT) AS violations FROM fact_claims
UNION ALL
SELECT 'fact_claims' AS table_name, 'month' AS column_name, CAST(7 AS INTEGER) AS max_length, CAST(count_if(length(month) > 7) AS BIGINT) AS violations FROM fact_claims
UNION ALL
SELECT 'fact_claims' AS table_name, 'diagnosis_code' AS column_name, CAST(10 AS INTEGER) AS max_length, CAST(count_if(length(diagnosis_code) > 10) AS BIGINT) AS violations FROM fact_claims
UNION ALL
SELECT 'fact_encounters' AS table_name, 'encounter_id' AS column_name, CAST(12 AS INTEGER) AS max_length, CAST(count_if(length(encounter_id) > 12) AS BIGINT) AS violations FROM fact_encounters
UNION ALL
SELECT 'fact_encounters' AS table_name, 'patient_id' AS column_name, CAST(10 AS INTEGER) AS max_length, CAST(count_if(length(patient_id) > 10) AS BIGINT) AS violations FROM fact_encounters
UNION ALL
SELECT 'fact_encounters' AS table_name, 'discharge_disposition' AS column_name, CAST(20 AS INTEGER) AS max_length, CAST(count_if(length(discharge_disposition) > 20) AS BIGINT) AS violations FROM fact_encounters
UNION ALL
SELECT 'fact_encounters' AS table_name, 'department' AS column_name, CAST(50 AS INTEGER) AS max_length, CAST(count_if(length(department) > 50) AS BIGINT) AS violations FROM fact_encounters
UNION ALL
SELECT 'fact_encounters' AS table_name, 'month' AS column_name, CAST(7 AS INTEGER) AS max_length, CAST(count_if(length(month) > 7) AS BIGINT) AS violations FROM fact_encounters
