-- Every pair of codes in the links that load.
SELECT icd10_code, cpt_code, count(*) AS pair_rows, count(DISTINCT encounter_id) AS encounter_count
FROM $loaded_diagnoses JOIN $loaded_procedures USING (encounter_id)
GROUP BY ALL
