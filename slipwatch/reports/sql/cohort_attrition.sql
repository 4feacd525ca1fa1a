WITH steps AS (
    SELECT unnest(range(1, 7))::INT AS step_no,
           unnest(['period', 'user', 'patient', 'mode', 'description', 'creator']) AS step_name
), failures AS (
    SELECT list_position([in_period, has_user, has_valid_patient, is_standard, is_specific,
                          is_by_person, false], false) AS first_failed
    FROM screened_orders
)
SELECT *, (SELECT count(*) FROM failures WHERE first_failed = step_no) AS dropped,
       (SELECT count(*) FROM failures WHERE first_failed > step_no) AS remaining
FROM steps
