WITH RECURSIVE links AS (
    SELECT encounter_id, 'D:' || icd10_code AS item FROM encounter_diagnoses JOIN diagnosis_codes USING (diagnosis_id)
    UNION SELECT encounter_id, 'P:' || cpt_code FROM encounter_procedures JOIN procedure_codes USING (procedure_id)
), items AS (
    FROM links WHERE encounter_id IS NOT NULL AND item IS NOT NULL
), occurrences AS (
    SELECT encounter_id, [item] AS code_set FROM items
    UNION ALL
    SELECT encounter_id, code_set || [item]
    FROM occurrences JOIN items USING (encounter_id)
    WHERE item > code_set[-1] AND len(code_set) < 4
    QUALIFY count(*) OVER (PARTITION BY code_set, item)
        >= (SELECT greatest(count(DISTINCT encounter_id) / 500, 5) FROM items)
)
SELECT array_to_string(code_set, '|') AS code_set, len(code_set)::INT AS set_size, count(*) AS encounter_count
FROM occurrences
WHERE len(code_set) > 1
GROUP BY occurrences.code_set
