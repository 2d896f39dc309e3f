SELECT encounter_id, encounters.provider_id,
       CASE WHEN record.provider_id IS NULL THEN 'none' WHEN changed_at IS NULL THEN 'roster' ELSE 'change' END
           AS record_source,
       record.specialty_id, record.department_id AS provider_department_id,
       changed_at IS NOT NULL AND providers.provider_id IS NOT NULL
           AND record.specialty_id IS DISTINCT FROM providers.specialty_id AS specialty_moved
FROM encounters
LEFT JOIN providers ON providers.provider_id = encounters.provider_id
LEFT JOIN $provider_records AS record
    ON record.provider_id = encounters.provider_id AND ifnull(changed_at, '-infinity') <= encounter_date
QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY changed_at DESC NULLS LAST) = 1
