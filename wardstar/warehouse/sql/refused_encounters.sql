-- Encounters that do not load, with the first requirement that they miss.
SELECT encounter_id,
       CASE WHEN patients.patient_id IS NULL THEN 'patient'
            WHEN providers.provider_id IS NULL THEN 'provider'
            WHEN specialty_name IS NULL THEN 'specialty'
            WHEN department_name IS NULL THEN 'department'
            WHEN encounter_type IS NULL THEN 'encounter_type'
            ELSE 'encounter_date' END AS reason
FROM encounters ANTI JOIN $loaded_encounters USING (encounter_id)
LEFT JOIN departments USING (department_id)
LEFT JOIN patients USING (patient_id)
LEFT JOIN providers USING (provider_id)
LEFT JOIN specialties USING (specialty_id)
