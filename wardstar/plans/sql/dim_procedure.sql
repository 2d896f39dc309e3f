SELECT row_number() OVER (ORDER BY procedure_id) AS procedure_key, * FROM procedure_codes WHERE cpt_code IS NOT NULL
