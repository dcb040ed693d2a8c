WITH claims AS (
    SELECT * FROM claims_raw QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingest_seq) = 1
),
stays AS (
    SELECT * FROM encounters_raw QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY ingest_seq) = 1
),
links AS (
    SELECT * FROM claim_stays_raw QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingest_seq) = 1
),
billed AS (
    SELECT s.encounter_id, c.approved, c.claim_amount, c.approved_amount
    FROM links l JOIN claims c USING (claim_id) JOIN stays s ON l.encounter_id = s.encounter_id AND c.patient_id = s.patient_id
)
SELECT s.encounter_id, any_value(s.patient_id) AS patient_id, any_value(s.department) AS department, any_value(s.cost_per_encounter) AS cost_per_encounter,
    count(b.encounter_id) AS total_claims, count(*) FILTER (NOT b.approved) AS denial_count,
    coalesce(sum(b.claim_amount), 0) AS total_billed, coalesce(sum(b.approved_amount), 0) AS total_approved,
    coalesce(sum(b.approved_amount), 0) - any_value(s.cost_per_encounter) AS margin
FROM stays s LEFT JOIN billed b ON s.encounter_id = b.encounter_id
GROUP BY s.encounter_id
