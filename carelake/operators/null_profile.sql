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
SELECT * FROM (
    SELECT 'dim_patients' AS table_name, 'patient_id' AS column_name, CAST(count(*) - count(patient_id) AS BIGINT) AS null_count FROM dim_patients
    UNION ALL
    SELECT 'dim_patients' AS table_name, 'age' AS column_name, CAST(count(*) - count(age) AS BIGINT) AS null_count FROM dim_patients
    UNION ALL
    SELECT 'dim_patients' AS table_name, 'gender' AS column_name, CAST(count(*) - count(gender) AS BIGINT) AS null_count FROM dim_patients
    UNION ALL
    SELECT 'dim_patients' AS table_name, 'primary_condition' AS column_name, CAST(count(*) - count(primary_condition) AS BIGINT) AS null_count FROM dim_patients
    UNION ALL
    SELECT 'dim_patients' AS table_name, 'payer_type' AS column_name, CAST(count(*) - count(payer_type) AS BIGINT) AS null_count FROM dim_patients
    UNION ALL
    SELECT 'dim_patients' AS table_name, 'enrollment_date' AS column_name, CAST(count(*) - count(enrollment_date) AS BIGINT) AS null_count FROM dim_patients
    UNION ALL
    SELECT 'dim_patients' AS table_name, 'age_group' AS column_name, CAST(count(*) - count(age_group) AS BIGINT) AS null_count FROM dim_patients
    UNION ALL
    SELECT 'dim_patients' AS table_name, 'is_chronic' AS column_name, CAST(count(*) - count(is_chronic) AS BIGINT) AS null_count FROM dim_patients
    UNION ALL
    SELECT 'fact_claims' AS table_name, 'claim_id' AS column_name, CAST(count(*) - count(claim_id) AS BIGINT) AS null_count FROM fact_claims
    UNION ALL
    SELECT 'fact_claims' AS table_name, 'patient_id' AS column_name, CAST(count(*) - count(patient_id) AS BIGINT) AS null_count FROM fact_claims
    UNION ALL
    SELECT 'fact_claims' AS table_name, 'claim_type' AS column_name, CAST(count(*) - count(claim_type) AS BIGINT) AS null_count FROM fact_claims
    UNION ALL
    SELECT 'fact_claims' AS table_name, 'claim_amount' AS column_name, CAST(count(*) - count(claim_amount) AS BIGINT) AS null_count FROM fact_claims
    UNION ALL
    SELECT 'fact_claims' AS table_name, 'approved_amount' AS column_name, CAST(count(*) - count(approved_amount) AS BIGINT) AS null_count FROM fact_claims
    UNION ALL
    SELECT 'fact_claims' AS table_name, 'approved' AS column_name, CAST(count(*) - count(approved) AS BIGINT) AS null_count FROM fact_claims
    UNION ALL
    SELECT 'fact_claims' AS table_name, 'claim_date' AS column_name, CAST(count(*) - count(claim_date) AS BIGINT) AS null_count FROM fact_claims
    UNION ALL
    SELECT 'fact_claims' AS table_name, 'month' AS column_name, CAST(count(*) - count(month) AS BIGINT) AS null_count FROM fact_claims
    UNION ALL
    SELECT 'fact_claims' AS table_name, 'diagnosis_code' AS column_name, CAST(count(*) - count(diagnosis_code) AS BIGINT) AS null_count FROM fact_claims
    UNION ALL
    SELECT 'fact_claims' AS table_name, 'denial_rate' AS column_name, CAST(count(*) - count(denial_rate) AS BIGINT) AS null_count FROM fact_claims
    UNION ALL
    SELECT 'fact_claims' AS table_name, 'net_amount' AS column_name, CAST(count(*) - count(net_amount) AS BIGINT) AS null_count FROM fact_claims
    UNION ALL
    SELECT 'fact_encounters' AS table_name, 'encounter_id' AS column_name, CAST(count(*) - count(encounter_id) AS BIGINT) AS null_count FROM fact_encounters
    UNION ALL
    SELECT 'fact_encounters' AS table_name, 'patient_id' AS column_name, CAST(count(*) - count(patient_id) AS BIGINT) AS null_count FROM fact_encounters
    UNION ALL
    SELECT 'fact_encounters' AS table_name, 'admit_date' AS column_name, CAST(count(*) - count(admit_date) AS BIGINT) AS null_count FROM fact_encounters
    UNION ALL
    SELECT 'fact_encounters' AS table_name, 'length_of_stay' AS column_name, CAST(count(*) - count(length_of_stay) AS BIGINT) AS null_count FROM fact_encounters
    UNION ALL
    SELECT 'fact_encounters' AS table_name, 'readmitted_30d' AS column_name, CAST(count(*) - count(readmitted_30d) AS BIGINT) AS null_count FROM fact_encounters
    UNION ALL
    SELECT 'fact_encounters' AS table_name, 'discharge_disposition' AS column_name, CAST(count(*) - count(discharge_disposition) AS BIGINT) AS null_count FROM fact_encounters
    UNION ALL
    SELECT 'fact_encounters' AS table_name, 'department' AS column_name, CAST(count(*) - count(department) AS BIGINT) AS null_count FROM fact_encounters
    UNION ALL
    SELECT 'fact_encounters' AS table_name, 'cost_per_encounter' AS column_name, CAST(count(*) - count(cost_per_encounter) AS BIGINT) AS null_count FROM fact_encounters
    UNION ALL
    SELECT 'fact_encounters' AS table_name, 'month' AS column_name, CAST(count(*) - count(month) AS BIGINT) AS null_count FROM fact_encounters
    UNION ALL
    SELECT 'fact_encounters' AS table_name, 'high_los' AS column_name, CAST(count(*) - count(high_los) AS BIGINT) AS null_count FROM fact_encounters
) WHERE null_count > 0
ORDER BY table_name, column_name
