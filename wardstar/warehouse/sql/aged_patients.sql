-- Patients with their age and age group on the default load date.
SELECT aged.* REPLACE (if(age < 0, 0, age)::INT AS age), ifnull(label, 'Unknown') AS age_group
FROM (SELECT *, 2026 - year(date_of_birth) - (strftime(date_of_birth, '%m-%d') > '02-28')::INT AS age FROM patients)
    AS aged
LEFT JOIN $age_groups ON aged.age BETWEEN youngest AND oldest
