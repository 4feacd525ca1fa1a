WITH RECURSIVE links(patient_id, other_id) AS (
    SELECT patient_id, reorder_patient_id FROM event_patients
    UNION
    SELECT reorder_patient_id, patient_id FROM event_patients
), reach(patient_id, lower_id) AS (
    SELECT patient_id, patient_id FROM links
    UNION
    SELECT other_id, lower_id FROM reach JOIN links USING (patient_id) WHERE lower_id < other_id
), members AS (
    SELECT patient_id, min(lower_id) AS group_id FROM reach GROUP BY ALL
), tallies AS (
    SELECT group_id, count(*) AS group_events
    FROM event_patients JOIN members USING (patient_id) GROUP BY ALL
)
SELECT patient_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, group_events,
       (SELECT count(*) FROM links l
        WHERE l.patient_id = m.patient_id AND l.other_id <> m.patient_id) AS partner_count
FROM members m JOIN tallies USING (group_id)
