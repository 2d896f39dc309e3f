WITH named AS (FROM specialties WHERE specialty_name IS NOT NULL),
at_first AS (SELECT provider_id, named.specialty_id FROM providers LEFT JOIN named USING (specialty_id)),
at_last AS (SELECT provider_id, named.specialty_id FROM $latest_providers LEFT JOIN named USING (specialty_id))
SELECT encounter_id, at_last.provider_id, ifnull(at_first.specialty_id, at_last.specialty_id) AS specialty_id,
       at_first.provider_id IS NULL AND at_last.provider_id IS NOT NULL AS provider_repaired,
       at_first.specialty_id IS NULL AND at_last.specialty_id IS NOT NULL AS specialty_repaired
FROM encounters LEFT JOIN at_first USING (provider_id) LEFT JOIN at_last USING (provider_id)
