WITH counts (table_name, column_name, row_count, filled, first_bad_id) AS (
    SELECT 'encounters', 'patient_id', count(*), count(patient_id),
           min(encounter_id) FILTER (patient_id IS NULL) FROM encounters
    UNION ALL
    SELECT 'encounters', 'provider_id', count(*), count(provider_id),
           min(encounter_id) FILTER (provider_id IS NULL) FROM encounters
    UNION ALL
    SELECT 'encounters', 'department_id', count(*), count(department_id),
           min(encounter_id) FILTER (department_id IS NULL) FROM encounters
    UNION ALL
    SELECT 'encounters', 'encounter_type', count(*), count(encounter_type),
           min(encounter_id) FILTER (encounter_type IS NULL) FROM encounters
    UNION ALL
    SELECT 'encounters', 'encounter_date', count(*), count(encounter_date),
           min(encounter_id) FILTER (encounter_date IS NULL) FROM encounters
    UNION ALL
    SELECT 'providers', 'specialty_id', count(*), count(specialty_id),
           min(provider_id) FILTER (specialty_id IS NULL) FROM providers
    UNION ALL
    SELECT 'specialties', 'specialty_name', count(*), count(specialty_name),
           min(specialty_id) FILTER (specialty_name IS NULL) FROM specialties
    UNION ALL
    SELECT 'departments', 'department_name', count(*), count(department_name),
           min(department_id) FILTER (department_name IS NULL) FROM departments
    UNION ALL
    SELECT 'diagnosis_codes', 'icd10_code', count(*), count(icd10_code),
           min(diagnosis_id) FILTER (icd10_code IS NULL) FROM diagnosis_codes
    UNION ALL
    SELECT 'procedure_codes', 'cpt_code', count(*), count(cpt_code),
           min(procedure_id) FILTER (cpt_code IS NULL) FROM procedure_codes
    UNION ALL
    SELECT 'encounter_diagnoses', 'encounter_id', count(*), count(encounter_id),
           min(encounter_diagnosis_id) FILTER (encounter_id IS NULL) FROM encounter_diagnoses
    UNION ALL
    SELECT 'encounter_diagnoses', 'diagnosis_id', count(*), count(diagnosis_id),
           min(encounter_diagnosis_id) FILTER (diagnosis_id IS NULL) FROM encounter_diagnoses
    UNION ALL
    SELECT 'encounter_procedures', 'encounter_id', count(*), count(encounter_id),
           min(encounter_procedure_id) FILTER (encounter_id IS NULL) FROM encounter_procedures
    UNION ALL
    SELECT 'encounter_procedures', 'procedure_id', count(*), count(procedure_id),
           min(encounter_procedure_id) FILTER (procedure_id IS NULL) FROM encounter_procedures
    UNION ALL
    SELECT 'billing', 'encounter_id', count(*), count(encounter_id),
           min(billing_id) FILTER (encounter_id IS NULL) FROM billing
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count, first_bad_id, null_count = 0 AS passed
FROM counts
