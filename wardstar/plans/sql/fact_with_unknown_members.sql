WITH resolved AS (
    SELECT encounter_id, patients.patient_id, providers.provider_id, specialties.specialty_id,
           departments.department_id, encounter_type, encounter_date::DATE AS encounter_day
    FROM encounters
    LEFT JOIN patients USING (patient_id)
    LEFT JOIN providers USING (provider_id)
    LEFT JOIN specialties ON specialties.specialty_id = providers.specialty_id AND specialty_name IS NOT NULL
    LEFT JOIN departments ON departments.department_id = encounters.department_id AND department_name IS NOT NULL
)
SELECT resolved.*,
       (4 - list_count([patient_id, provider_id, specialty_id, department_id])
           + (encounter_type IS NULL)::INT + (encounter_day IS NULL)::INT)::INT AS unknown_keys,
       claim_count::INT AS claim_count, total_allowed_amount
FROM resolved JOIN $encounter_measures USING (encounter_id)
