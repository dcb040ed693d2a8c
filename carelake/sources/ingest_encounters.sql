SELECT encounter_id, patient_id, admit_date, length_of_stay, readmitted_30d, discharge_disposition, department, cost_per_encounter, ingest_seq
FROM encounters_raw
