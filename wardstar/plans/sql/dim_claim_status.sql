SELECT DISTINCT (dense_rank() OVER (ORDER BY claim_status))::INT AS claim_status_key, claim_status
FROM billing
WHERE claim_status IS NOT NULL
