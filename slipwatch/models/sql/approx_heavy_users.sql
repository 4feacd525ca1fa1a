SELECT user_id, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM access_log WHERE user_id IS NOT NULL GROUP BY user_id
QUALIFY 1000 * estimated_rows >= total_rows
