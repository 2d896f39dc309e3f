SELECT department_id, year(encounter_date)::SMALLINT AS year, department_name,
       count(*) AS total_encounters,
       count(*) FILTER (encounter_type = 'Inpatient') AS inpatient_encounters,
       count(DISTINCT patient_id) AS unique_patients,
       ifnull(sum(length_of_stay_days), 0)::BIGINT AS stay_days,
       sum(diagnosis_count)::BIGINT AS diagnosis_count,
       sum(procedure_count)::BIGINT AS procedure_count,
       sum(claim_count)::BIGINT AS claim_count,
       sum(total_claim_amount) AS total_claim_amount,
       sum(total_allowed_amount) AS total_allowed_amount
FROM $loaded_encounters JOIN $encounter_measures USING (encounter_id) JOIN departments USING (department_id)
GROUP BY ALL
