-- Attempts paired with every catalogue row of their task, rolled up per user-day.
SELECT s.user_id, CAST(s."timestamp" AS DATE) AS day,
       COUNT(s.submit) AS n_submits,
       COUNT(DISTINCT s.task_id) AS n_tasks,
       COUNT(*) FILTER (WHERE s.is_solved) AS n_solved,
       AVG(t.task_level) AS avg_level_task,
       MAX(t.task_level) FILTER (WHERE s.is_solved) AS max_level_task_solved,
       SUM(s.score) FILTER (WHERE s.is_solved) AS day_score
FROM submits s JOIN tasks t ON s.task_id = t.task_id
GROUP BY 1, 2
