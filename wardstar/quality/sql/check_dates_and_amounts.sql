SELECT 'discharge_before_start' AS rule_name, encounter_id AS row_id, encounter_id
FROM encounters WHERE discharge_date < encounter_date
UNION ALL
SELECT 'encounter_before_birth', encounter_id, encounter_id
FROM encounters JOIN patients USING (patient_id) WHERE encounter_date::DATE < date_of_birth
UNION ALL
SELECT 'procedure_before_encounter', encounter_procedure_id, encounter_id
FROM encounter_procedures JOIN encounters USING (encounter_id) WHERE procedure_date < encounter_date::DATE
UNION ALL
SELECT 'procedure_after_discharge', encounter_procedure_id, encounter_id
FROM encounter_procedures JOIN encounters USING (encounter_id) WHERE procedure_date > discharge_date::DATE
UNION ALL
SELECT 'claim_before_encounter', billing_id, encounter_id
FROM billing JOIN encounters USING (encounter_id) WHERE claim_date < encounter_date::DATE
UNION ALL
SELECT 'allowed_above_claim', billing_id, encounter_id
FROM billing WHERE abs(allowed_amount) > abs(claim_amount)
