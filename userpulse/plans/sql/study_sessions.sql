-- Study sessions: runs of a student's attempts with at most 30 minutes between neighbours.
WITH once AS (SELECT DISTINCT submit_id, "timestamp" AS tried_at, user_id, task_id, is_solved FROM submits),
marked AS (
  SELECT *, CASE WHEN tried_at <= LAG(tried_at) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM once WINDOW w AS (PARTITION BY user_id ORDER BY tried_at, submit_id)),
numbered AS (SELECT *, SUM(opens) OVER (PARTITION BY user_id ORDER BY tried_at, submit_id) AS session FROM marked)
SELECT user_id, MIN(tried_at) AS session_start, MAX(tried_at) AS session_end,
       date_diff('microsecond', MIN(tried_at), MAX(tried_at)) / 60000000.0 AS minutes, COUNT(*) AS attempts,
       COUNT(DISTINCT task_id) AS tasks, COUNT(*) FILTER (WHERE is_solved) AS solved
FROM numbered GROUP BY user_id, session
