WITH pairs AS (
    SELECT specialty_name, icd10_code, cpt_code, count(*) AS pair_rows, count(DISTINCT encounter_id) AS encounter_count
    FROM $loaded_encounters JOIN $loaded_diagnoses USING (encounter_id) JOIN $loaded_procedures USING (encounter_id)
    GROUP BY ALL
)
SELECT specialty_name, (row_number() OVER ranking)::INT AS pair_rank, * EXCLUDE (specialty_name)
FROM pairs
WINDOW ranking AS (PARTITION BY specialty_name ORDER BY encounter_count DESC, pair_rows DESC, icd10_code, cpt_code)
QUALIFY pair_rank <= 20
