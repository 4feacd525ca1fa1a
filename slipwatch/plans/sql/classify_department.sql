SELECT order_id, order_kind, dept_id,
       if(rtrim(specialty, ' ') = 'Emergency Medicine', 'ED',
          if(rtrim(icu_yn, ' ') = 'Y', 'ICU', '???')) AS dept_type
FROM event_detail
