-- Every user x every observed date, zero-filled.
WITH days AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS day FROM submits),
     users AS (SELECT DISTINCT user_id FROM submits),
     daily AS (
       SELECT user_id, CAST("timestamp" AS DATE) AS day,
              COUNT(submit) AS n_submits, COUNT(DISTINCT task_id) AS n_tasks,
              COUNT(*) FILTER (WHERE is_solved) AS n_solved
       FROM submits GROUP BY 1, 2)
SELECT u.user_id, d.day,
       COALESCE(a.n_submits, 0) AS n_submits,
       COALESCE(a.n_tasks, 0) AS n_tasks,
       COALESCE(a.n_solved, 0) AS n_solved
FROM users u CROSS JOIN days d
LEFT JOIN daily a ON a.user_id = u.user_id AND a.day = d.day
ORDER BY 1, 2
