SELECT icd10_code, cpt_code,
       max(pair_rows) FILTER (NOT star) AS source_pair_rows,
       max(pair_rows) FILTER (star) AS star_pair_rows,
       max(encounter_count) FILTER (NOT star) AS source_encounters,
       max(encounter_count) FILTER (star) AS star_encounters
FROM (SELECT *, false AS star FROM $source_code_pairs UNION ALL SELECT *, true FROM $star_code_pairs)
GROUP BY ALL
HAVING count(*) = 1 OR source_pair_rows <> star_pair_rows OR source_encounters <> star_encounters
