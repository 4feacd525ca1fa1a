-- The three required columns cannot be null after enrichment, so only lengths are stated.
WITH limits(column_name, most) AS (VALUES
    ('dept_match_yn', 1), ('week_begin_str', 10), ('order_kind', 16), ('user_id', 18),
    ('patient_id', 18), ('day_of_week', 18), ('user_role', 66), ('creator_provider_type', 66),
    ('creator_class', 80), ('creator_template', 160)
), cells AS (
    UNPIVOT (SELECT order_id, COLUMNS(* EXCLUDE (order_id))::VARCHAR FROM build_event_table)
    ON COLUMNS(* EXCLUDE (order_id)) INTO NAME column_name VALUE content
)
SELECT order_id, column_name, 'too_long' AS problem, count(*) AS bad_rows,
       max(length(content))::INT AS longest
FROM cells LEFT JOIN limits USING (column_name)
WHERE length(content) > coalesce(most, 254)
GROUP BY ALL
