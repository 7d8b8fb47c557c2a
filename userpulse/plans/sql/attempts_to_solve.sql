-- Mean attempt number of first successes per user.
WITH first AS (
  SELECT user_id, task_id, MIN(submit) AS first_success
  FROM submits WHERE is_solved AND submit > 0
  GROUP BY 1, 2)
SELECT user_id, COUNT(*) AS tasks_solved, AVG(first_success) AS avg_attempts_to_solve
FROM first GROUP BY 1
