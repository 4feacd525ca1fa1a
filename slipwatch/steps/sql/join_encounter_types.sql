SELECT order_id, order_kind, e.enc_type, r.enc_type AS reorder_enc_type
FROM event_detail d
LEFT JOIN encounter_types e ON e.encounter_id = d.encounter_id
LEFT JOIN encounter_types r ON r.encounter_id = d.reorder_encounter_id
