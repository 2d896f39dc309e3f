WITH attempts(attempt, number) AS (VALUES ('roster', 1), ('current', 2)),
attempted_providers AS (
    SELECT attempt, first_name, last_name, credential
    FROM (FROM providers UNION ALL BY NAME FROM provider_changes) JOIN attempts ON number = 2 OR change_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY attempt, provider_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
),
dimension_rows(attempt, table_name, texts) AS (
    SELECT attempt, 'dim_provider', [first_name, last_name, credential] FROM attempted_providers
    UNION ALL SELECT NULL, 'dim_patient', [first_name, last_name, mrn, gender] FROM patients
    UNION ALL SELECT NULL, 'dim_specialty', [specialty_name, specialty_code] FROM specialties WHERE specialty_name NOTNULL
    UNION ALL SELECT NULL, 'dim_department', [department_name] FROM departments
    UNION ALL SELECT DISTINCT NULL, 'dim_encounter_type', [encounter_type] FROM encounters
    UNION ALL SELECT NULL, 'dim_diagnosis', [icd10_code, icd10_description] FROM diagnosis_codes WHERE icd10_code NOTNULL
    UNION ALL SELECT NULL, 'dim_procedure', [cpt_code, cpt_description] FROM procedure_codes WHERE cpt_code NOTNULL
),
limits(table_name, place, column_name, longest) AS (
    VALUES ('dim_patient', 1, 'first_name', 100), ('dim_patient', 2, 'last_name', 100), ('dim_patient', 3, 'mrn', 20),
           ('dim_patient', 4, 'gender', 1), ('dim_provider', 1, 'first_name', 100), ('dim_provider', 2, 'last_name', 100),
           ('dim_provider', 3, 'credential', 20), ('dim_specialty', 1, 'specialty_name', 100),
           ('dim_specialty', 2, 'specialty_code', 10), ('dim_department', 1, 'department_name', 100),
           ('dim_encounter_type', 1, 'type_name', 50), ('dim_diagnosis', 1, 'icd10_code', 10),
           ('dim_diagnosis', 2, 'icd10_description', 200), ('dim_procedure', 1, 'cpt_code', 10),
           ('dim_procedure', 2, 'cpt_description', 200)
),
counted AS (
    SELECT a.attempt, number, l.table_name, column_name, count(*) FILTER (length(texts[place]) > longest) AS violations
    FROM attempts a CROSS JOIN limits l
    LEFT JOIN dimension_rows d ON d.table_name = l.table_name AND ifnull(d.attempt, a.attempt) = a.attempt
    GROUP BY ALL
),
outcomes AS (
    SELECT attempt, number, sum(violations) = 0 AS published,
           (SELECT count(*) FROM attempted_providers p WHERE p.attempt = counted.attempt) AS provider_rows
    FROM counted GROUP BY attempt, number
)
SELECT attempt, table_name, column_name, violations, published,
       max(if(published, provider_rows, 0)) OVER (ORDER BY number) AS visible_providers
FROM counted JOIN outcomes USING (attempt, number)
