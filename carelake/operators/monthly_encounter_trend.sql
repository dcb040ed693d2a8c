WITH fact_encounters AS (
    SELECT encounter_id, patient_id, admit_date, length_of_stay, readmitted_30d, discharge_disposition,
        department, cost_per_encounter, strftime(admit_date, '%Y-%m') AS month,
        length_of_stay >= 7 AS high_los
    FROM encounters_raw
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY ingest_seq) = 1
)
SELECT month, encounters, avg_los, readmit_rate, readmit_rate * 100 AS readmit_rate_pct, 15 AS benchmark_pct
FROM (
    SELECT month, CAST(count(*) AS BIGINT) AS encounters,
        (CAST(sum(length_of_stay) AS DOUBLE) / NULLIF(count(length_of_stay), 0)) AS avg_los,
        (CAST(sum(CAST(readmitted_30d AS INTEGER)) AS DOUBLE) / NULLIF(count(CAST(readmitted_30d AS INTEGER)), 0)) AS readmit_rate
    FROM fact_encounters WHERE month IS NOT NULL GROUP BY month
)
ORDER BY month
