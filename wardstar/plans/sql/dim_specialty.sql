SELECT row_number() OVER (ORDER BY specialty_id) AS specialty_key, * FROM specialties WHERE specialty_name IS NOT NULL
