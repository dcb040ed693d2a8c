SELECT 'patients_raw' AS table_name, CAST(count(*) - count(DISTINCT patient_id) - coalesce(max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS duplicates FROM patients_raw
UNION ALL
SELECT 'claims_raw' AS table_name, CAST(count(*) - count(DISTINCT claim_id) - coalesce(max(CASE WHEN claim_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS duplicates FROM claims_raw
UNION ALL
SELECT 'encounters_raw' AS table_name, CAST(count(*) - count(DISTINCT encounter_id) - coalesce(max(CASE WHEN encounter_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS duplicates FROM encounters_raw
