WITH loaded AS $loaded_encounters, refused AS (
    SELECT 'encounters' AS table_name, reason FROM $refused_encounters
    UNION ALL SELECT 'specialties', 'specialty_name' FROM specialties WHERE specialty_name IS NULL
    UNION ALL SELECT 'departments', 'department_name' FROM departments WHERE department_name IS NULL
    UNION ALL SELECT 'diagnosis_codes', 'icd10_code' FROM diagnosis_codes WHERE icd10_code IS NULL
    UNION ALL SELECT 'procedure_codes', 'cpt_code' FROM procedure_codes WHERE cpt_code IS NULL
    UNION ALL SELECT 'billing', 'encounter' FROM billing ANTI JOIN loaded USING (encounter_id)
    UNION ALL
    SELECT 'encounter_diagnoses', if(patient_id IS NULL, 'encounter', if(icd10_code IS NULL, 'code', 'repeated_link'))
    FROM encounter_diagnoses ANTI JOIN $loaded_diagnoses USING (encounter_diagnosis_id)
    LEFT JOIN loaded USING (encounter_id) LEFT JOIN diagnosis_codes USING (diagnosis_id)
    UNION ALL
    SELECT 'encounter_procedures', if(patient_id IS NULL, 'encounter', if(cpt_code IS NULL, 'code', 'repeated_link'))
    FROM encounter_procedures ANTI JOIN $loaded_procedures USING (encounter_procedure_id)
    LEFT JOIN loaded USING (encounter_id) LEFT JOIN procedure_codes USING (procedure_id)
)
SELECT table_name, reason, count(*) AS row_count FROM refused GROUP BY ALL
