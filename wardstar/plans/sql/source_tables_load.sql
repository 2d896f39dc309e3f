WITH
good_specialties AS (FROM specialties WHERE (length(specialty_name) > 100 OR length(specialty_code) > 10) IS NOT TRUE),
good_departments AS (FROM departments WHERE (length(department_name) > 100) IS NOT TRUE),
good_diagnoses AS (FROM diagnosis_codes WHERE (length(icd10_code) > 10 OR length(icd10_description) > 200) IS NOT TRUE),
good_procedures AS (FROM procedure_codes WHERE (length(cpt_code) > 10 OR length(cpt_description) > 200) IS NOT TRUE),
good_patients AS (
    FROM patients
    QUALIFY (count(mrn) OVER (PARTITION BY mrn) > 1 OR length(first_name) > 100 OR length(last_name) > 100
             OR length(gender) > 1 OR length(mrn) > 20) IS NOT TRUE
), good_providers AS (
    FROM providers
    WHERE (length(first_name) > 100 OR length(last_name) > 100 OR length(credential) > 20) IS NOT TRUE
      AND (specialty_id IS NULL OR specialty_id IN (SELECT specialty_id FROM good_specialties))
      AND (department_id IS NULL OR department_id IN (SELECT department_id FROM good_departments))
), good_encounters AS (
    SELECT encounter_id FROM encounters
    WHERE (length(encounter_type) > 50) IS NOT TRUE
      AND (patient_id IS NULL OR patient_id IN (SELECT patient_id FROM good_patients))
      AND (provider_id IS NULL OR provider_id IN (SELECT provider_id FROM good_providers))
      AND (department_id IS NULL OR department_id IN (SELECT department_id FROM good_departments))
), counts (table_name, rows_read, rows_loaded) AS (
    SELECT 'specialties', count(*), (SELECT count(*) FROM good_specialties) FROM specialties
    UNION ALL SELECT 'departments', count(*), (SELECT count(*) FROM good_departments) FROM departments
    UNION ALL SELECT 'diagnosis_codes', count(*), (SELECT count(*) FROM good_diagnoses) FROM diagnosis_codes
    UNION ALL SELECT 'procedure_codes', count(*), (SELECT count(*) FROM good_procedures) FROM procedure_codes
    UNION ALL SELECT 'patients', count(*), (SELECT count(*) FROM good_patients) FROM patients
    UNION ALL SELECT 'providers', count(*), (SELECT count(*) FROM good_providers) FROM providers
    UNION ALL SELECT 'encounters', count(*), (SELECT count(*) FROM good_encounters) FROM encounters
    UNION ALL
    SELECT 'billing', count(*), count(*) FILTER (encounter_id IS NULL OR encounter_id IN (FROM good_encounters))
    FROM billing
    UNION ALL
    SELECT 'encounter_diagnoses', count(*), count(*) FILTER (
        (encounter_id IS NULL OR encounter_id IN (FROM good_encounters))
        AND (diagnosis_id IS NULL OR diagnosis_id IN (SELECT diagnosis_id FROM good_diagnoses)))
    FROM encounter_diagnoses
    UNION ALL
    SELECT 'encounter_procedures', count(*), count(*) FILTER (
        (encounter_id IS NULL OR encounter_id IN (FROM good_encounters))
        AND (procedure_id IS NULL OR procedure_id IN (SELECT procedure_id FROM good_procedures)))
    FROM encounter_procedures
)
SELECT *, rows_read - rows_loaded AS rows_rejected FROM counts
