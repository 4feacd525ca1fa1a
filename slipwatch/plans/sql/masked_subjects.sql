-- Who gets a mask.
SELECT 'user' AS kind, user_id AS subject_id FROM event_detail
UNION
SELECT 'creator', creator_id FROM event_detail WHERE creator_id IS NOT NULL
