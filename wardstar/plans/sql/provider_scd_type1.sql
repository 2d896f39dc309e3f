SELECT provider_id, row_number() OVER (ORDER BY roster.provider_id NULLS LAST, provider_id) AS provider_key,
       if(roster.provider_id IS NULL, NULL, provider_key) AS previous_key,
       latest.first_name, latest.last_name, latest.credential, latest.specialty_id, latest.department_id,
       CASE WHEN roster.provider_id IS NULL THEN 'inserted'
            WHEN provider_id IN (SELECT provider_id FROM (
                FROM providers INTERSECT SELECT * EXCLUDE (change_id, changed_at) FROM $latest_providers
            )) THEN 'unchanged'
            ELSE 'updated' END AS load_action
FROM $latest_providers AS latest LEFT JOIN providers AS roster USING (provider_id)
