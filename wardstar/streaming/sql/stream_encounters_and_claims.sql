SELECT encounter_id, patient_id IS NOT NULL AS in_fact, count(billing_id) AS claim_count,
       ifnull(sum(claim_amount), 0) AS total_claim_amount, ifnull(sum(allowed_amount), 0) AS total_allowed_amount
FROM $loaded_encounters FULL JOIN $current_claims USING (encounter_id)
GROUP BY ALL
