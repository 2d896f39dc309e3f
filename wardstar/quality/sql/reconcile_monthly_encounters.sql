SELECT month_start, specialty_name, encounter_type,
       max(total_encounters) FILTER (NOT star) AS source_encounters,
       max(total_encounters) FILTER (star) AS star_encounters,
       max(unique_patients) FILTER (NOT star) AS source_patients,
       max(unique_patients) FILTER (star) AS star_patients
FROM (SELECT *, false AS star FROM $source_months UNION ALL SELECT *, true FROM $star_months)
GROUP BY ALL
HAVING count(*) = 1 OR source_encounters <> star_encounters OR source_patients <> star_patients
