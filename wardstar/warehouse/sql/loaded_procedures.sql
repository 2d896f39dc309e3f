-- The first link of each loaded encounter to each procedure that has a code.
SELECT encounter_procedures.*, cpt_code
FROM encounter_procedures JOIN procedure_codes USING (procedure_id) SEMI JOIN $loaded_encounters USING (encounter_id)
WHERE cpt_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY encounter_id, procedure_id ORDER BY encounter_procedure_id) = 1
