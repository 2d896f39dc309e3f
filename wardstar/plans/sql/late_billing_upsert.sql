SELECT corrected.*,
       corrected.claim_count <> billed.claim_count OR corrected.total_claim_amount <> billed.total_claim_amount
           OR corrected.total_allowed_amount <> billed.total_allowed_amount AS changed
FROM $corrected_totals AS corrected JOIN $encounter_measures AS billed USING (encounter_id)
