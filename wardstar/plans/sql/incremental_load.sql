WITH facts AS (
    SELECT encounter_id, encounter_date_key, encounter_date >= '2025-12-01' AS is_new,
           row_number() OVER (ORDER BY is_new, encounter_id) AS encounter_key
    FROM $loaded_encounters
    WHERE encounter_date < '2026-01-01'
)
SELECT encounter_id, encounter_key, if(is_new, NULL, encounter_key) AS previous_key, encounter_date_key,
       count(billing_id)::INT AS claim_count, ifnull(sum(claim_amount), 0) AS total_claim_amount,
       ifnull(sum(allowed_amount), 0) AS total_allowed_amount,
       CASE WHEN is_new THEN 'inserted' WHEN max(claim_date) >= '2025-12-01' THEN 'updated' ELSE 'unchanged' END
           AS load_action
FROM facts LEFT JOIN (FROM billing WHERE claim_date IS NULL OR claim_date < '2026-01-01') USING (encounter_id)
GROUP BY encounter_id, encounter_key, encounter_date_key, is_new
