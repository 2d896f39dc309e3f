SELECT billing_id, min(billing_id) OVER copies AS original_billing_id, encounter_id, claim_date, claim_amount,
       allowed_amount, count(*) OVER copies AS set_size
FROM billing
WHERE encounter_id IS NOT NULL AND claim_date IS NOT NULL AND claim_amount IS NOT NULL
WINDOW copies AS (PARTITION BY encounter_id, claim_date, claim_amount)
QUALIFY billing_id > original_billing_id
