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
claims_month AS (
    SELECT month, count(claim_id) AS total_claims,
        coalesce(sum(claim_amount), 0) AS total_billed,
        coalesce(sum(approved_amount), 0) AS total_approved,
        coalesce(sum(denial_rate), 0) AS denial_count
    FROM fact_claims WHERE month IS NOT NULL GROUP BY month
),
encounters_month AS (
    SELECT month, count(*) AS total_encounters, sum(length_of_stay) AS los_sum, count(length_of_stay) AS los_n,
        count_if(readmitted_30d) AS readmission_count, sum(cost_per_encounter) AS cost_sum,
        count(cost_per_encounter) AS cost_n
    FROM fact_encounters WHERE month IS NOT NULL GROUP BY month
),
kpi_monthly_summary AS (
    SELECT coalesce(c.month, e.month) AS month,
        CAST(coalesce(c.total_claims, 0) AS BIGINT) AS total_claims,
        CAST(coalesce(c.total_billed, 0) AS DECIMAL(22,2)) AS total_billed,
        CAST(coalesce(c.total_approved, 0) AS DECIMAL(22,2)) AS total_approved,
        CAST(coalesce(c.denial_count, 0) AS BIGINT) AS denial_count,
        CAST(coalesce(e.total_encounters, 0) AS BIGINT) AS total_encounters,
        CAST(coalesce((CAST((sign((CAST((e.los_sum) * 1 AS HUGEINT) * 100)) * ((2 * abs((CAST((e.los_sum) * 1 AS HUGEINT) * 100)) + (CAST((e.los_n) AS HUGEINT) * 1)) // (2 * NULLIF((CAST((e.los_n) AS HUGEINT) * 1), 0)))) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2)), 0) AS DECIMAL(12,2)) AS avg_los,
        CAST(coalesce(e.readmission_count, 0) AS BIGINT) AS readmission_count,
        CAST(coalesce((CAST((sign((CAST((e.cost_sum) * 100 AS HUGEINT) * 100)) * ((2 * abs((CAST((e.cost_sum) * 100 AS HUGEINT) * 100)) + (CAST((e.cost_n) AS HUGEINT) * 100)) // (2 * NULLIF((CAST((e.cost_n) AS HUGEINT) * 100), 0)))) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2)), 0) AS DECIMAL(12,2)) AS avg_cost_per_encounter,
        CAST((CAST((sign((CAST((coalesce(e.readmission_count, 0)) * 1 AS HUGEINT) * 10000)) * ((2 * abs((CAST((coalesce(e.readmission_count, 0)) * 1 AS HUGEINT) * 10000)) + (CAST((coalesce(e.total_encounters, 0)) AS HUGEINT) * 1)) // (2 * NULLIF((CAST((coalesce(e.total_encounters, 0)) AS HUGEINT) * 1), 0)))) AS DECIMAL(38,0)) * 0.0001::DECIMAL(5,4)) AS DECIMAL(6,4)) AS readmission_rate,
        CAST((CAST((sign((CAST((coalesce(c.denial_count, 0)) * 1 AS HUGEINT) * 10000)) * ((2 * abs((CAST((coalesce(c.denial_count, 0)) * 1 AS HUGEINT) * 10000)) + (CAST((coalesce(c.total_claims, 0)) AS HUGEINT) * 1)) // (2 * NULLIF((CAST((coalesce(c.total_claims, 0)) AS HUGEINT) * 1), 0)))) AS DECIMAL(38,0)) * 0.0001::DECIMAL(5,4)) AS DECIMAL(6,4)) AS denial_rate_pct
    FROM claims_month c FULL OUTER JOIN encounters_month e ON c.month = e.month
)
SELECT 'dim_patients' AS table_name, 'patient_id' AS column_name, 'not_null' AS rule, CAST(count(*) - count(patient_id) AS BIGINT) AS violations FROM dim_patients
UNION ALL
SELECT 'dim_patients', 'patient_id', 'unique', CAST(count(patient_id) - count(DISTINCT patient_id) AS BIGINT) FROM dim_patients
UNION ALL
SELECT 'fact_claims' AS table_name, 'claim_id' AS column_name, 'not_null' AS rule, CAST(count(*) - count(claim_id) AS BIGINT) AS violations FROM fact_claims
UNION ALL
SELECT 'fact_claims', 'claim_id', 'unique', CAST(count(claim_id) - count(DISTINCT claim_id) AS BIGINT) FROM fact_claims
UNION ALL
SELECT 'fact_encounters' AS table_name, 'encounter_id' AS column_name, 'not_null' AS rule, CAST(count(*) - count(encounter_id) AS BIGINT) AS violations FROM fact_encounters
UNION ALL
SELECT 'fact_encounters', 'encounter_id', 'unique', CAST(count(encounter_id) - count(DISTINCT encounter_id) AS BIGINT) FROM fact_encounters
UNION ALL
SELECT 'kpi_monthly_summary' AS table_name, 'month' AS column_name, 'not_null' AS rule, CAST(count(*) - count(month) AS BIGINT) AS violations FROM kpi_monthly_summary
UNION ALL
SELECT 'kpi_monthly_summary', 'month', 'unique', CAST(count(month) - count(DISTINCT month) AS BIGINT) FROM kpi_monthly_summary
