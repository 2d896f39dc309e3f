-- Every pair of codes in the link tables.
SELECT icd10_code, cpt_code, count(*) AS pair_rows, count(DISTINCT encounter_id) AS encounter_count
FROM (encounter_diagnoses JOIN diagnosis_codes USING (diagnosis_id))
JOIN (encounter_procedures JOIN procedure_codes USING (procedure_id)) USING (encounter_id)
GROUP BY ALL
