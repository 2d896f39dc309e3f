-- Every loaded encounter's current claims, counted and summed.
SELECT encounter_id, count(billing_id)::INT AS claim_count,
       ifnull(sum(claim_amount), 0) AS total_claim_amount, ifnull(sum(allowed_amount), 0) AS total_allowed_amount
FROM $loaded_encounters LEFT JOIN $current_claims USING (encounter_id)
GROUP BY encounter_id
