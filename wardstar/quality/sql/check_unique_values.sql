SELECT table_name, column_name, repeated_value, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id
FROM (SELECT 'patients' AS table_name, 'mrn' AS column_name, mrn AS repeated_value, patient_id AS id FROM patients
      UNION ALL SELECT 'specialties', 'specialty_name', specialty_name, specialty_id FROM specialties
      UNION ALL SELECT 'departments', 'department_name', department_name, department_id FROM departments
      UNION ALL SELECT 'diagnosis_codes', 'icd10_code', icd10_code, diagnosis_id FROM diagnosis_codes
      UNION ALL SELECT 'procedure_codes', 'cpt_code', cpt_code, procedure_id FROM procedure_codes)
WHERE repeated_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
