SELECT encounter_id, reason, diagnosis_count, procedure_count, claim_count, total_allowed_amount AS lost_allowed_amount
FROM $refused_encounters JOIN $encounter_measures USING (encounter_id)
