SELECT date_trunc('month', claim_date)::DATE AS month_start, specialty_name,
       sum(allowed_amount) AS total_allowed_amount, count(*) AS total_claims
FROM billing JOIN $attributed_encounters USING (encounter_id)
GROUP BY ALL
ORDER BY month_start NULLS LAST, total_allowed_amount DESC NULLS FIRST
