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
SELECT CASE WHEN p.is_chronic THEN 'Chronic' ELSE 'Non-Chronic' END AS is_chronic,
    CAST(count(*) AS BIGINT) AS encounters,
    (CAST(sum(e.length_of_stay) AS DOUBLE) / NULLIF(count(e.length_of_stay), 0)) AS avg_los,
    (CAST(sum(CAST(e.readmitted_30d AS INTEGER)) AS DOUBLE) / NULLIF(count(CAST(e.readmitted_30d AS INTEGER)), 0)) AS readmit_rate,
    (CAST(sum(e.cost_per_encounter) AS DOUBLE) / NULLIF(count(e.cost_per_encounter), 0)) AS avg_cost
FROM fact_encounters e JOIN dim_patients p ON e.patient_id = p.patient_id
GROUP BY p.is_chronic
ORDER BY p.is_chronic
