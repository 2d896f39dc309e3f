WITH children AS (
    SELECT 'providers' AS table_name, specialty_id, department_id FROM providers
    UNION ALL BY NAME SELECT 'encounters' AS table_name, patient_id, provider_id, department_id FROM encounters
    UNION ALL BY NAME SELECT 'encounter_diagnoses' AS table_name, encounter_id, diagnosis_id FROM encounter_diagnoses
    UNION ALL BY NAME SELECT 'encounter_procedures' AS table_name, encounter_id, procedure_id FROM encounter_procedures
    UNION ALL BY NAME SELECT 'billing' AS table_name, encounter_id FROM billing
    UNION ALL BY NAME SELECT 'billing_feed' AS table_name, encounter_id FROM billing_feed
), parents AS (
    SELECT 'specialty_id' AS column_name, specialty_id AS id FROM specialties
    UNION ALL SELECT 'department_id', department_id FROM departments
    UNION ALL SELECT 'patient_id', patient_id FROM patients
    UNION ALL SELECT 'provider_id', provider_id FROM providers
    UNION ALL SELECT 'encounter_id', encounter_id FROM encounters
    UNION ALL SELECT 'diagnosis_id', diagnosis_id FROM diagnosis_codes
    UNION ALL SELECT 'procedure_id', procedure_id FROM procedure_codes
)
SELECT table_name, column_name, id AS missing_id, count(*) AS row_count
FROM (UNPIVOT children ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE id)
ANTI JOIN parents USING (column_name, id)
GROUP BY ALL
