-- Keys follow the order of arrival. These are the keys of a stream that arrives all at once.
SELECT row_number() OVER (ORDER BY encounter_id) AS encounter_key, encounter_id, patient_id, provider_id, specialty_id,
       department_id, encounter_date_key, length_of_stay_days, encounter_type = 'Inpatient' AS is_inpatient_flag,
       0 AS diagnosis_count, 0 AS procedure_count, 0 AS claim_count, 0.00 AS total_claim_amount,
       0.00 AS total_allowed_amount
FROM $loaded_encounters
