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
fact_encounters AS (
    SELECT encounter_id, patient_id, admit_date, length_of_stay, readmitted_30d, discharge_disposition,
        department, cost_per_encounter, strftime(admit_date, '%Y-%m') AS month,
        length_of_stay >= 7 AS high_los
    FROM encounters_raw
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY ingest_seq) = 1
)
SELECT p.payer_type,
    CAST(count(DISTINCT e.patient_id) AS BIGINT) AS unique_patients,
    CAST(count(*) AS BIGINT) AS total_encounters,
    CAST((CAST((sign((CAST((sum(e.length_of_stay)) * 1 AS HUGEINT) * 100)) * ((2 * abs((CAST((sum(e.length_of_stay)) * 1 AS HUGEINT) * 100)) + (CAST((count(e.length_of_stay)) AS HUGEINT) * 1)) // (2 * NULLIF((CAST((count(e.length_of_stay)) AS HUGEINT) * 1), 0)))) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2)) AS DECIMAL(12,2)) AS avg_los,
    CAST(round(sum(e.cost_per_encounter), 2) AS DECIMAL(22,2)) AS total_cost,
    CAST((CAST((sign((CAST((sum(e.cost_per_encounter)) * 100 AS HUGEINT) * 100)) * ((2 * abs((CAST((sum(e.cost_per_encounter)) * 100 AS HUGEINT) * 100)) + (CAST((count(e.cost_per_encounter)) AS HUGEINT) * 100)) // (2 * NULLIF((CAST((count(e.cost_per_encounter)) AS HUGEINT) * 100), 0)))) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2)) AS DECIMAL(12,2)) AS avg_cost_per_encounter,
    CAST(sum(CAST(e.readmitted_30d AS INTEGER)) AS BIGINT) AS total_readmissions
FROM fact_encounters e JOIN dim_patients p ON e.patient_id = p.patient_id
GROUP BY p.payer_type
ORDER BY total_cost DESC NULLS FIRST, p.payer_type
