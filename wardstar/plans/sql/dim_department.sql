SELECT row_number() OVER (ORDER BY department_id) AS department_key, *
FROM departments
WHERE department_name IS NOT NULL
