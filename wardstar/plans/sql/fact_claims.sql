WITH claims AS (
    SELECT *, if(claim_status IS NULL, NULL, dense_rank() OVER (ORDER BY claim_status))::INT AS claim_status_key
    FROM billing
)
SELECT billing_id, encounter_id, specialty_id, encounter_date_key,
       strftime(claim_date, '%Y%m%d')::INT AS claim_date_key, claim_status_key, claim_status, claim_amount,
       allowed_amount
FROM claims JOIN $loaded_encounters USING (encounter_id)
