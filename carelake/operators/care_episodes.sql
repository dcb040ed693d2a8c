WITH stays AS (
    SELECT * FROM encounters_raw QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY ingest_seq) = 1
),
known AS (
    SELECT *, admit_date + length_of_stay AS discharge
    FROM stays WHERE patient_id IS NOT NULL AND admit_date IS NOT NULL AND length_of_stay >= 0
),
marked AS (
    SELECT *, coalesce(admit_date - max(discharge) OVER (
        PARTITION BY patient_id ORDER BY admit_date, encounter_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 30, true) AS starts
    FROM known
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY patient_id ORDER BY admit_date, encounter_id ROWS UNBOUNDED PRECEDING) AS episode
    FROM marked
)
SELECT patient_id, min(admit_date) AS episode_start, max(discharge) AS episode_end, count(*) AS stays,
    sum(length_of_stay) AS total_stay_days, coalesce(sum(cost_per_encounter), 0) AS total_cost
FROM numbered GROUP BY patient_id, episode
