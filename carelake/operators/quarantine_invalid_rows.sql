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
SELECT 'dim_patients' AS table_name, patient_id AS record_key, list_sort(list_distinct([CASE WHEN patient_id IS NULL THEN 'patient_id:not_null' END, CASE WHEN age IS NULL THEN 'age:not_null' END, CASE WHEN gender IS NULL THEN 'gender:not_null' END, CASE WHEN age < 0 OR age > 130 THEN 'age:range' END, CASE WHEN length(patient_id) > 10 THEN 'patient_id:max_length' END, CASE WHEN length(gender) > 10 THEN 'gender:max_length' END, CASE WHEN length(primary_condition) > 50 THEN 'primary_condition:max_length' END, CASE WHEN length(payer_type) > 30 THEN 'payer_type:max_length' END, CASE WHEN length(age_group) > 10 THEN 'age_group:max_length' END])) AS rules FROM dim_patients f
UNION ALL
SELECT 'fact_claims' AS table_name, claim_id AS record_key, list_sort(list_distinct([CASE WHEN claim_id IS NULL THEN 'claim_id:not_null' END, CASE WHEN claim_type IS NULL THEN 'claim_type:not_null' END, CASE WHEN claim_amount IS NULL THEN 'claim_amount:not_null' END, CASE WHEN claim_date IS NULL THEN 'claim_date:not_null' END, CASE WHEN length(claim_id) > 12 THEN 'claim_id:max_length' END, CASE WHEN length(patient_id) > 10 THEN 'patient_id:max_length' END, CASE WHEN length(claim_type) > 20 THEN 'claim_type:max_length' END, CASE WHEN length(month) > 7 THEN 'month:max_length' END, CASE WHEN length(diagnosis_code) > 10 THEN 'diagnosis_code:max_length' END, CASE WHEN patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_patients p WHERE p.patient_id = f.patient_id) THEN 'patient_id:foreign_key' END])) AS rules FROM fact_claims f
UNION ALL
SELECT 'fact_encounters' AS table_name, encounter_id AS record_key, list_sort(list_distinct([CASE WHEN encounter_id IS NULL THEN 'encounter_id:not_null' END, CASE WHEN admit_date IS NULL THEN 'admit_date:not_null' END, CASE WHEN length_of_stay IS NULL THEN 'length_of_stay:not_null' END, CASE WHEN length_of_stay < 0 THEN 'length_of_stay:range' END, CASE WHEN length(encounter_id) > 12 THEN 'encounter_id:max_length' END, CASE WHEN length(patient_id) > 10 THEN 'patient_id:max_length' END, CASE WHEN length(discharge_disposition) > 20 THEN 'discharge_disposition:max_length' END, CASE WHEN length(department) > 50 THEN 'department:max_length' END, CASE WHEN length(month) > 7 THEN 'month:max_length' END, CASE WHEN patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_patients p WHERE p.patient_id = f.patient_id) THEN 'patient_id:foreign_key' END])) AS rules FROM fact_encounters f
) WHERE len(rules) > 0
