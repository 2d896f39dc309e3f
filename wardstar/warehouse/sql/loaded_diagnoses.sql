-- The first link of each loaded encounter to each diagnosis that has a code.
SELECT encounter_diagnoses.*, icd10_code
FROM encounter_diagnoses JOIN diagnosis_codes USING (diagnosis_id) SEMI JOIN $loaded_encounters USING (encounter_id)
WHERE icd10_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY encounter_id, diagnosis_id ORDER BY encounter_diagnosis_id) = 1
