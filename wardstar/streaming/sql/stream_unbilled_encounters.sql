SELECT encounter_id, discharge_date::DATE AS discharge_day, min(claim_date) AS first_claim_date,
       if(count(claim_date) = 0, 'unbilled', 'billed_late') AS billing_state
FROM encounters LEFT JOIN billing USING (encounter_id)
WHERE discharge_date IS NOT NULL
GROUP BY encounter_id, discharge_date
HAVING count(*) FILTER (claim_date <= discharge_date::DATE + 30) = 0
