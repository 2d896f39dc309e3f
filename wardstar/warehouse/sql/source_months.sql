-- Encounters and patients by month, specialty and type in the normalized tables.
SELECT date_trunc('month', encounter_date)::DATE AS month_start, specialty_name, encounter_type,
       count(*) AS total_encounters, count(DISTINCT patient_id) AS unique_patients
FROM $attributed_encounters
GROUP BY ALL
