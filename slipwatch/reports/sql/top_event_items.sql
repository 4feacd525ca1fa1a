WITH items AS (
    SELECT code_set, code, count(*) AS order_count, count(*) FILTER (is_event) AS event_count
    FROM (SELECT is_event, unnest(['medication', 'procedure']) AS code_set,
                 unnest([medication_id, proc_id]) AS code
          FROM judged_orders)
    WHERE code IS NOT NULL GROUP BY ALL HAVING event_count > 0
)
SELECT code_set,
       row_number() OVER (PARTITION BY code_set ORDER BY event_count DESC, order_count, code)::INT AS item_rank,
       code AS item_id, code_name AS item_name, order_count, event_count
FROM items LEFT JOIN code_names USING (code_set, code)
QUALIFY item_rank <= 20
