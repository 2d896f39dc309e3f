SELECT date_trunc('week', procedure_date)::DATE AS week_start, cpt_code, week(procedure_date)::SMALLINT AS week_of_year,
       count(*) AS procedure_count,
       count(*) FILTER (isodow(procedure_date) > 5) AS weekend_count,
       count(DISTINCT patient_id) AS unique_patients
FROM $loaded_procedures JOIN encounters USING (encounter_id)
WHERE procedure_date IS NOT NULL
GROUP BY ALL
