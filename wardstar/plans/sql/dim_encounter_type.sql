SELECT DISTINCT (dense_rank() OVER (ORDER BY encounter_type))::SMALLINT AS encounter_type_key,
       encounter_type AS type_name
FROM encounters
WHERE encounter_type IS NOT NULL
