WITH RECURSIVE cleaned AS (
    SELECT patient_id, date_of_birth,
           nullif(translate(trim(COLUMNS('mrn|first_name|last_name'), ' '),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS '\0'
    FROM patients
), matches AS (
    SELECT a.patient_id AS reached, b.patient_id AS other FROM cleaned AS a JOIN cleaned AS b USING (mrn)
    UNION
    SELECT a.patient_id, b.patient_id FROM cleaned AS a JOIN cleaned AS b USING (first_name, last_name, date_of_birth)
), walks AS (
    SELECT patient_id, patient_id AS reached FROM patients
    UNION
    SELECT patient_id, other FROM walks JOIN matches USING (reached)
)
SELECT patient_id, min(reached) AS master_patient_id, count(*) AS cluster_size FROM walks GROUP BY patient_id
