WITH claims AS (
    SELECT * FROM claims_raw QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingest_seq) = 1
),
stays AS (
    SELECT * FROM encounters_raw QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY ingest_seq) = 1
)
SELECT 'fact_claims' AS table_name, claim_id AS record_id, claim_date AS service_date, claim_amount AS amount
FROM claims
WHERE patient_id = 'P000000001' AND claim_type = 'Outpatient' AND claim_date BETWEEN DATE '2023-04-01' AND DATE '2023-06-30'
UNION ALL
SELECT 'fact_encounters', encounter_id, admit_date, cost_per_encounter
FROM stays WHERE patient_id = 'P000000001' AND admit_date BETWEEN DATE '2023-04-01' AND DATE '2023-06-30'
