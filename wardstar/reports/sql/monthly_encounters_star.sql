SELECT year(month_start)::SMALLINT AS year, month(month_start)::SMALLINT AS month, *
FROM $star_months
ORDER BY month_start, specialty_name, encounter_type
