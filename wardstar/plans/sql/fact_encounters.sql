SELECT row_number() OVER (ORDER BY encounter_id) AS encounter_key, encounter_id, patient_id, provider_id, specialty_id,
       department_id, encounter_type, encounter_date_key, strftime(discharge_date, '%Y%m%d')::INT AS discharge_date_key,
       diagnosis_count::INT AS diagnosis_count, procedure_count::INT AS procedure_count,
       claim_count::INT AS claim_count, total_claim_amount, total_allowed_amount, length_of_stay_days,
       encounter_type = 'Inpatient' AS is_inpatient_flag
FROM $loaded_encounters JOIN $encounter_measures USING (encounter_id)
