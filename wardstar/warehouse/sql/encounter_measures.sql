-- Every encounter's child rows, counted and summed.
SELECT encounter_id,
       (SELECT count(*) FROM encounter_diagnoses WHERE encounter_id = visit.encounter_id) AS diagnosis_count,
       (SELECT count(*) FROM encounter_procedures WHERE encounter_id = visit.encounter_id) AS procedure_count,
       (SELECT count(*) FROM billing WHERE encounter_id = visit.encounter_id) AS claim_count,
       (SELECT ifnull(sum(claim_amount), 0) FROM billing WHERE encounter_id = visit.encounter_id) AS total_claim_amount,
       (SELECT ifnull(sum(allowed_amount), 0) FROM billing WHERE encounter_id = visit.encounter_id)
           AS total_allowed_amount
FROM encounters AS visit
