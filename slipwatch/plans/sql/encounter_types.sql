SELECT encounter_id, enc_type_code, code_name AS enc_type
FROM encounters LEFT JOIN code_names ON code_set = 'encounter_type' AND code = enc_type_code
