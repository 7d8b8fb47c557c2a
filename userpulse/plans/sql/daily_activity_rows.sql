-- Daily rollup counting every attempt row.
SELECT user_id,
       CAST("timestamp" AS DATE) AS day,
       COUNT(*) AS n_submits,
       COUNT(DISTINCT task_id) AS n_tasks,
       COUNT(*) FILTER (WHERE is_solved) AS n_solved
FROM submits
GROUP BY 1, 2
