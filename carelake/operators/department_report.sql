WITH fact_encounters AS (
    SELECT encounter_id, patient_id, admit_date, length_of_stay, readmitted_30d, discharge_disposition,
        department, cost_per_encounter, strftime(admit_date, '%Y-%m') AS month,
        length_of_stay >= 7 AS high_los
    FROM encounters_raw
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY ingest_seq) = 1
)
SELECT department,
    CAST(count(*) AS BIGINT) AS total_encounters,
    CAST((CAST((sign((CAST((sum(length_of_stay)) * 1 AS HUGEINT) * 100)) * ((2 * abs((CAST((sum(length_of_stay)) * 1 AS HUGEINT) * 100)) + (CAST((count(length_of_stay)) AS HUGEINT) * 1)) // (2 * NULLIF((CAST((count(length_of_stay)) AS HUGEINT) * 1), 0)))) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2)) AS DECIMAL(12,2)) AS avg_los,
    CAST((CAST((sign((CAST((sum(CAST(readmitted_30d AS INTEGER))) * 1 AS HUGEINT) * 100)) * ((2 * abs((CAST((sum(CAST(readmitted_30d AS INTEGER))) * 1 AS HUGEINT) * 100)) + (CAST((count(readmitted_30d)) AS HUGEINT) * 1)) // (2 * NULLIF((CAST((count(readmitted_30d)) AS HUGEINT) * 1), 0)))) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2)) * 100 AS DECIMAL(5,2)) AS readmission_rate,
    CAST((CAST((sign((CAST((sum(cost_per_encounter)) * 100 AS HUGEINT) * 100)) * ((2 * abs((CAST((sum(cost_per_encounter)) * 100 AS HUGEINT) * 100)) + (CAST((count(cost_per_encounter)) AS HUGEINT) * 100)) // (2 * NULLIF((CAST((count(cost_per_encounter)) AS HUGEINT) * 100), 0)))) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2)) AS DECIMAL(12,2)) AS avg_cost,
    CAST(coalesce(sum(cost_per_encounter), 0) AS DECIMAL(22,2)) AS total_cost
FROM fact_encounters
WHERE department IS NOT NULL
GROUP BY department
ORDER BY total_encounters DESC, department
