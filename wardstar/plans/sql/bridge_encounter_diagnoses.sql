SELECT encounter_key, diagnosis_key, encounter_id, diagnosis_id, diagnosis_sequence
FROM $loaded_diagnoses
JOIN (SELECT encounter_id, row_number() OVER (ORDER BY encounter_id) AS encounter_key FROM $loaded_encounters)
    USING (encounter_id)
JOIN (SELECT diagnosis_id, count(icd10_code) OVER (ORDER BY diagnosis_id) AS diagnosis_key FROM diagnosis_codes)
    USING (diagnosis_id)
