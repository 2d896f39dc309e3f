WITH codes AS (
    SELECT encounter_id, icd10_code AS code, count(*) OVER (PARTITION BY icd10_code) AS support
    FROM encounter_diagnoses JOIN diagnosis_codes USING (diagnosis_id)
    WHERE encounter_id IS NOT NULL AND icd10_code IS NOT NULL
    GROUP BY encounter_id, icd10_code
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS encounters_both, a.support AS encounters_a,
       b.support AS encounters_b,
       count(*) * (SELECT count(DISTINCT encounter_id) FROM codes) / (a.support * b.support) AS lift
FROM codes AS a JOIN codes AS b USING (encounter_id)
WHERE a.code < b.code
GROUP BY a.code, b.code, a.support, b.support
HAVING count(*) >= 5
