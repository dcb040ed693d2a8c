WITH fact_encounters AS (
    SELECT encounter_id, patient_id, admit_date, length_of_stay, readmitted_30d, discharge_disposition,
        department, cost_per_encounter, strftime(admit_date, '%Y-%m') AS month,
        length_of_stay >= 7 AS high_los
    FROM encounters_raw
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY ingest_seq) = 1
)
SELECT (SELECT percentile_cont(0.9) WITHIN GROUP (ORDER BY CAST(cost_per_encounter AS DOUBLE)) FROM fact_encounters) AS cost_p90
