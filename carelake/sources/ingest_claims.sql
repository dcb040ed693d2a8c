SELECT claim_id, patient_id, claim_type, claim_amount, approved_amount, approved, claim_date, diagnosis_code, received_at, ingest_seq
FROM claims_raw
