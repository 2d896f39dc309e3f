SELECT date_trunc('month', encounter_date)::DATE AS month_start, count(*) AS encounter_count
FROM encounters
GROUP BY ALL
ORDER BY month_start NULLS LAST
LIMIT 12
