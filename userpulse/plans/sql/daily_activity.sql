-- Daily rollup: non-NULL attempt numbers, distinct tasks, successful attempts per active user-day.
SELECT user_id,
       CAST("timestamp" AS DATE) AS day,
       COUNT(submit) AS n_submits,
       COUNT(DISTINCT task_id) AS n_tasks,
       COUNT(*) FILTER (WHERE is_solved) AS n_solved
FROM submits
GROUP BY 1, 2
ORDER BY 1, 2
