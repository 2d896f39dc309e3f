SELECT encounter_id, (SELECT count(*) FROM $loaded_encounters) + row_number() OVER (ORDER BY encounter_id)
           AS encounter_key,
       reason, claim_count::INT AS claim_count, total_allowed_amount
FROM $refused_encounters JOIN encounters USING (encounter_id) JOIN $encounter_measures USING (encounter_id)
WHERE encounter_type IS NOT NULL AND encounter_date IS NOT NULL
  AND patient_id IN (SELECT patient_id FROM patients)
  AND department_id IN (SELECT department_id FROM departments WHERE department_name IS NOT NULL)
  AND provider_id IN (SELECT provider_id FROM $latest_providers JOIN specialties USING (specialty_id)
                      WHERE specialty_name IS NOT NULL)
