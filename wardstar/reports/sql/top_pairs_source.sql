FROM $source_code_pairs
ORDER BY encounter_count DESC, pair_rows DESC, icd10_code, cpt_code
LIMIT 20
