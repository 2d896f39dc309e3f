WITH members (dimension_name, natural_id, member_label, detail, floor, capacity) AS (
    SELECT 'dim_specialty', *, NULL, NULL FROM specialties
    UNION ALL SELECT 'dim_department', department_id, department_name, NULL, floor, capacity FROM departments
    UNION ALL SELECT 'dim_diagnosis', *, NULL, NULL FROM diagnosis_codes
    UNION ALL SELECT 'dim_procedure', *, NULL, NULL FROM procedure_codes
)
SELECT dimension_name, natural_id, row_number() OVER (PARTITION BY dimension_name ORDER BY natural_id) AS surrogate_key,
       member_label, detail, floor, capacity
FROM members
WHERE member_label IS NOT NULL
