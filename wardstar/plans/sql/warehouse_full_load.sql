SELECT 'dim_date' AS table_name, ifnull(last_day - first_day + 1, 0) AS row_count FROM $calendar_span
UNION ALL SELECT 'dim_patient', count(*) FROM patients
UNION ALL SELECT 'dim_provider', count(*) FROM providers
UNION ALL SELECT 'dim_specialty', count(specialty_name) FROM specialties
UNION ALL SELECT 'dim_department', count(department_name) FROM departments
UNION ALL SELECT 'dim_diagnosis', count(icd10_code) FROM diagnosis_codes
UNION ALL SELECT 'dim_procedure', count(cpt_code) FROM procedure_codes
UNION ALL SELECT 'dim_encounter_type', count(DISTINCT encounter_type) FROM encounters
UNION ALL SELECT 'fact_encounters', count(*) FROM $loaded_encounters
UNION ALL SELECT 'bridge_encounter_diagnoses', count(*) FROM $loaded_diagnoses
UNION ALL SELECT 'bridge_encounter_procedures', count(*) FROM $loaded_procedures
