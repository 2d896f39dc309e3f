WITH loaded AS $loaded_encounters, rules AS (
    SELECT 'null_encounter_type' AS rule_name, count(*) - count(encounter_type) AS violations FROM encounters
    UNION ALL SELECT 'null_specialty_name', count(*) - count(specialty_name) FROM specialties
    UNION ALL SELECT 'null_department_name', count(*) - count(department_name) FROM departments
    UNION ALL SELECT 'null_icd10_code', count(*) - count(icd10_code) FROM diagnosis_codes
    UNION ALL SELECT 'null_cpt_code', count(*) - count(cpt_code) FROM procedure_codes
    UNION ALL SELECT 'repeated_mrn', count(*) FROM (SELECT mrn FROM patients GROUP BY mrn HAVING count(mrn) > 1)
    UNION ALL SELECT 'repeated_diagnosis_link', count(*) FROM (
        SELECT encounter_id, diagnosis_id
        FROM loaded JOIN encounter_diagnoses USING (encounter_id) JOIN diagnosis_codes USING (diagnosis_id)
        GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'repeated_procedure_link', count(*) FROM (
        SELECT encounter_id, procedure_id
        FROM loaded JOIN encounter_procedures USING (encounter_id) JOIN procedure_codes USING (procedure_id)
        GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'total_overflow', count(encounter_id) FROM (
        SELECT encounter_id FROM billing
        GROUP BY ALL HAVING greatest(abs(sum(claim_amount)), abs(sum(allowed_amount))) > 9999999999.99)
)
SELECT *, sum(violations) OVER () = 0 AS published, (SELECT count(*) FROM loaded) AS visible_fact_rows
FROM rules
