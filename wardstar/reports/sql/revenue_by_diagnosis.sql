WITH shares AS (
    SELECT encounter_id, icd10_code, (total_allowed_amount * 100)::BIGINT AS cents,
           count(*) OVER (PARTITION BY encounter_id) AS parts,
           row_number() OVER (PARTITION BY encounter_id ORDER BY diagnosis_sequence, diagnosis_id) AS position,
           sign(cents) * (abs(cents) // parts) AS even_share
    FROM $loaded_encounters JOIN $encounter_measures USING (encounter_id)
    LEFT JOIN $loaded_diagnoses USING (encounter_id)
)
SELECT icd10_code, count(DISTINCT encounter_id) AS encounter_count,
       sum(if(position = 1, cents - (parts - 1) * even_share, even_share))::BIGINT * 0.01 AS allocated_amount
FROM shares
GROUP BY icd10_code
