-- Loaded encounters and their patients by month, specialty and type.
SELECT encounter_month AS month_start, specialty_name, encounter_type,
       count(*) AS total_encounters, count(DISTINCT patient_id) AS unique_patients
FROM $loaded_encounters
GROUP BY ALL
