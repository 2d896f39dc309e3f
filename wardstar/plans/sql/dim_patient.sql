SELECT row_number() OVER (ORDER BY patient_id) AS patient_key, patient_id, mrn, first_name, last_name, gender,
       date_of_birth, age, age_group
FROM $aged_patients
