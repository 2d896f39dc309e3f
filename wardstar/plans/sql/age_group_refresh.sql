-- Both load dates are a 28 February, so everyone already born is one year younger on the first.
SELECT patient_id, row_number() OVER (ORDER BY patient_id) AS patient_key, patient_key AS previous_key,
       ifnull(label, 'Unknown') AS previous_age_group, age_group, age_group <> previous_age_group AS changed, age
FROM $aged_patients LEFT JOIN $age_groups ON age - 1 BETWEEN youngest AND oldest
