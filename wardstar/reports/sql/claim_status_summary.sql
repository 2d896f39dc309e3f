SELECT specialty_name, claim_status, count(*) AS claim_count,
       ifnull(sum(claim_amount), 0) AS total_claim_amount, ifnull(sum(allowed_amount), 0) AS total_allowed_amount,
       round((100000 * count(*) // sum(count(*)) OVER (PARTITION BY specialty_name))::BIGINT * 0.001, 2)::DECIMAL(5, 2)
           AS claim_share_pct
FROM $current_claims JOIN $attributed_encounters USING (encounter_id)
GROUP BY specialty_name, claim_status
