WITH fact_encounters AS (
    SELECT encounter_id, patient_id, admit_date, length_of_stay, readmitted_30d, discharge_disposition,
        department, cost_per_encounter, strftime(admit_date, '%Y-%m') AS month,
        length_of_stay >= 7 AS high_los
    FROM encounters_raw
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY ingest_seq) = 1
),
encounters_month AS (
    SELECT month, count(*) AS total_encounters, sum(length_of_stay) AS los_sum, count(length_of_stay) AS los_n,
        count_if(readmitted_30d) AS readmission_count, sum(cost_per_encounter) AS cost_sum,
        count(cost_per_encounter) AS cost_n
    FROM fact_encounters WHERE month IS NOT NULL GROUP BY month
)
SELECT month, CAST(total_encounters AS BIGINT) AS total_encounters,
    CAST(los_sum AS DOUBLE) / NULLIF(los_n, 0) AS avg_los,
    CAST(readmission_count AS BIGINT) AS readmission_count,
    CAST(cost_sum AS DOUBLE) / NULLIF(cost_n, 0) AS avg_cost_per_encounter
FROM encounters_month ORDER BY month
