WITH stays AS (
    SELECT *, CASE WHEN length_of_stay >= 0 THEN admit_date + length_of_stay END AS discharge_date
    FROM encounters_raw
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY ingest_seq) = 1
),
followed AS (
    SELECT s.*, (
        SELECT min(n.admit_date) FROM stays n
        WHERE n.patient_id = s.patient_id AND n.admit_date > s.admit_date AND n.admit_date >= s.discharge_date
    ) AS next_admit_date
    FROM stays s
),
derived AS (
    SELECT *, CAST(next_admit_date - discharge_date AS INTEGER) AS days_to_next,
        CASE WHEN patient_id IS NOT NULL AND discharge_date IS NOT NULL
            THEN coalesce(next_admit_date - discharge_date <= 30, false) END AS derived_readmitted
    FROM followed
)
SELECT encounter_id, patient_id, readmitted_30d, discharge_date, next_admit_date, days_to_next, derived_readmitted,
    derived_readmitted = readmitted_30d AS agrees
FROM derived
