SELECT age_group, gender,
       count(DISTINCT patient_id) AS patient_count,
       count(DISTINCT patient_id) FILTER (encounter_id IS NOT NULL) AS active_patients,
       count(encounter_id) AS total_encounters,
       count(*) FILTER (encounter_type = 'Inpatient') AS inpatient_encounters,
       count(*) FILTER (encounter_type = 'ER') AS er_encounters,
       ifnull(sum(total_allowed_amount), 0) AS total_allowed_amount,
       1000 * count(encounter_id) / count(DISTINCT patient_id) AS encounters_per_1000
FROM $aged_patients LEFT JOIN (FROM $loaded_encounters JOIN $encounter_measures USING (encounter_id)) USING (patient_id)
GROUP BY age_group, gender
