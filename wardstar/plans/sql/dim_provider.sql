SELECT row_number() OVER (ORDER BY provider_id) AS provider_key, * FROM providers
