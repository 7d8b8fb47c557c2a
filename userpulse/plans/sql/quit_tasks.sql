-- How often each task was the last one that a student tried before leaving.
WITH days AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS day FROM submits),
tries AS (SELECT * FROM submits WHERE submit IS NOT NULL),
last AS (
  SELECT * FROM (SELECT DISTINCT * FROM tries)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY "timestamp" DESC, submit_id DESC) = 1),
gone AS (SELECT * FROM last WHERE (SELECT COUNT(*) FROM days WHERE day > CAST(last."timestamp" AS DATE)) >= 14),
quits AS (SELECT task_id, COUNT(*) AS q, COUNT(*) FILTER (WHERE is_solved IS NOT TRUE) AS u FROM gone GROUP BY 1),
tried AS (SELECT task_id, COUNT(DISTINCT user_id) AS students FROM tries GROUP BY 1)
SELECT task_id, students, COALESCE(q, 0) AS quits, COALESCE(u, 0) AS unsolved_quits, COALESCE(q, 0) / students AS quit_rate
FROM tried LEFT JOIN quits USING (task_id)
