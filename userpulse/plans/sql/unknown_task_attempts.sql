-- Attempts at tasks missing from the catalogue.
SELECT task_id, COUNT(*) AS attempts, COUNT(DISTINCT user_id) AS users,
       MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen
FROM submits s
WHERE NOT EXISTS (SELECT 1 FROM tasks t WHERE t.task_id = s.task_id)
GROUP BY task_id
