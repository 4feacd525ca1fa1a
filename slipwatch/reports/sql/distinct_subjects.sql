SELECT 'patient' AS kind, patient_id AS subject_id FROM event_detail WHERE patient_id IS NOT NULL
UNION
SELECT 'user', user_id FROM event_detail
