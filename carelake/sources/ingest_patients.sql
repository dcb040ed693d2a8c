SELECT patient_id, age, gender, primary_condition, payer_type, enrollment_date, ingest_seq
FROM patients_raw
