WITH stages(stage, cutoff) AS (
    VALUES ('load', DATE '2025-12-01'), ('increment', DATE '2026-01-01'), ('feed', DATE '2026-01-01')
),
claims AS (
    SELECT stage, billing_id, encounter_id, allowed_amount
    FROM (FROM billing UNION ALL BY NAME FROM billing_feed)
    JOIN stages ON if(message_id IS NULL, ifnull(claim_date < cutoff, true), stage = 'feed')
    QUALIFY row_number() OVER (PARTITION BY stage, billing_id ORDER BY posted_at DESC NULLS LAST, message_id DESC) = 1
),
facts AS (
    SELECT stage, encounter_id, count(billing_id) AS claim_count, ifnull(sum(allowed_amount), 0) AS allowed
    FROM $loaded_encounters JOIN stages ON encounter_date < cutoff LEFT JOIN claims USING (stage, encounter_id)
    GROUP BY ALL
)
SELECT stage, count(encounter_id) AS fact_rows, ifnull(sum(diagnoses), 0)::BIGINT AS diagnosis_links,
       ifnull(sum(procedures), 0)::BIGINT AS procedure_links, ifnull(sum(claim_count), 0)::BIGINT AS total_claims,
       ifnull(sum(allowed), 0) AS total_allowed_amount, fact_rows AS stats_rows, max(allowed) AS stats_max_allowed
FROM stages LEFT JOIN facts USING (stage)
LEFT JOIN (SELECT encounter_id, count(*) AS diagnoses FROM $loaded_diagnoses GROUP BY ALL) USING (encounter_id)
LEFT JOIN (SELECT encounter_id, count(*) AS procedures FROM $loaded_procedures GROUP BY ALL) USING (encounter_id)
GROUP BY stage
