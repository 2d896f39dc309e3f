SELECT encounter_key, procedure_key, encounter_id, procedure_id,
       strftime(procedure_date, '%Y%m%d')::INT AS procedure_date_key
FROM $loaded_procedures
JOIN (SELECT encounter_id, row_number() OVER (ORDER BY encounter_id) AS encounter_key FROM $loaded_encounters)
    USING (encounter_id)
JOIN (SELECT procedure_id, count(cpt_code) OVER (ORDER BY procedure_id) AS procedure_key FROM procedure_codes)
    USING (procedure_id)
