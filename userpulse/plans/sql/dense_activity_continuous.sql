-- Every user x every date from the first to the last day, guarded counts.
WITH bounds AS (SELECT MIN(CAST("timestamp" AS DATE)) AS lo, MAX(CAST("timestamp" AS DATE)) AS hi FROM submits),
     days AS (SELECT CAST(g.d AS DATE) AS day FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS g(d)),
     users AS (SELECT DISTINCT user_id FROM submits)
SELECT u.user_id, d.day,
       COUNT(s.submit) FILTER (WHERE s.submit > 0) AS n_submits,
       COUNT(DISTINCT s.task_id) FILTER (WHERE s.task_id > 0) AS n_tasks,
       COUNT(*) FILTER (WHERE s.is_solved) AS n_solved
FROM users u CROSS JOIN days d
LEFT JOIN submits s ON s.user_id = u.user_id AND CAST(s."timestamp" AS DATE) = d.day
GROUP BY 1, 2
