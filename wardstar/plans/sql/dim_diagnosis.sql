SELECT row_number() OVER (ORDER BY diagnosis_id) AS diagnosis_key, * FROM diagnosis_codes WHERE icd10_code IS NOT NULL
