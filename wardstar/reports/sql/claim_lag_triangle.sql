WITH cells AS (
    SELECT date_trunc('month', encounter_date)::DATE AS encounter_month,
           date_diff('month', encounter_date::DATE, claim_date)::INT AS lag_months,
           count(*) AS claim_count, ifnull(sum(allowed_amount), 0) AS allowed_amount
    FROM $current_claims JOIN encounters USING (encounter_id)
    WHERE claim_date IS NOT NULL AND encounter_date IS NOT NULL
    GROUP BY encounter_month, lag_months
)
SELECT *, sum(allowed_amount) OVER (PARTITION BY encounter_month ORDER BY lag_months) AS cumulative_amount,
       cumulative_amount::DOUBLE / nullif(sum(allowed_amount) OVER (PARTITION BY encounter_month), 0)
           AS completion_ratio
FROM cells
