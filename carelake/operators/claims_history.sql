WITH marked AS (
    SELECT *, lag(row(patient_id, claim_type, claim_amount, approved_amount, approved, claim_date, diagnosis_code))
        OVER (PARTITION BY claim_id ORDER BY ingest_seq)
        IS DISTINCT FROM row(patient_id, claim_type, claim_amount, approved_amount, approved, claim_date, diagnosis_code) AS opens
    FROM (SELECT DISTINCT * FROM claims_raw WHERE claim_id IS NOT NULL)
)
SELECT claim_id, CAST(row_number() OVER w AS INTEGER) AS version, patient_id, claim_type, claim_amount, approved_amount,
    approved, claim_date, diagnosis_code, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
    lead(ingest_seq) OVER w IS NULL AS is_current
FROM marked WHERE opens
WINDOW w AS (PARTITION BY claim_id ORDER BY ingest_seq)
