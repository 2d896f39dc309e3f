SELECT row_number() OVER (ORDER BY valid_from IS NOT NULL, provider_id, valid_from) AS provider_key, *
FROM $provider_versions
