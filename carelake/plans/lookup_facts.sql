WITH claims AS (
    SELECT * FROM claims_raw QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingest_seq) = 1
),
stays AS (
    SELECT * FROM encounters_raw QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY ingest_seq) = 1
)
SELECT 'fact_claims' AS table_name, claim_id AS record_id, patient_id, claim_date AS service_date, claim_amount AS amount
FROM claims WHERE claim_date BETWEEN DATE '2023-03-06' AND DATE '2023-03-12' AND claim_type = 'ER'
UNION ALL
SELECT 'fact_encounters', encounter_id, patient_id, admit_date, cost_per_encounter
FROM stays WHERE admit_date BETWEEN DATE '2023-03-06' AND DATE '2023-03-12' AND department = 'Cardiology'
