-- Per month: the encounters that load, their links that load, and their revenue.
SELECT encounter_month AS month_start, count(DISTINCT encounter_id) AS fact_rows,
       count(diagnosis_id) AS diagnosis_links, count(procedure_id) AS procedure_links,
       ifnull(sum(allowed_amount), 0) AS total_allowed_amount
FROM $loaded_encounters
LEFT JOIN (FROM $loaded_diagnoses UNION ALL BY NAME FROM $loaded_procedures UNION ALL BY NAME FROM billing)
    USING (encounter_id)
GROUP BY encounter_month
