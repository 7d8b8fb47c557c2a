-- Distinct solved tasks over distinct attempted tasks in the last 14 calendar days.
WITH days AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS day FROM submits),
users AS (SELECT DISTINCT user_id FROM submits),
grid AS (SELECT u.user_id, d.day FROM users u CROSS JOIN days d),
rows AS (SELECT user_id, CAST("timestamp" AS DATE) AS day, task_id, submit, is_solved FROM submits),
c AS (
  SELECT g.day, g.user_id,
         COUNT(DISTINCT r.task_id) FILTER (WHERE r.submit > 0) AS attempted,
         COUNT(DISTINCT r.task_id) FILTER (WHERE r.is_solved) AS solved
  FROM grid g LEFT JOIN rows r ON r.user_id = g.user_id AND r.day BETWEEN g.day - 13 AND g.day
  GROUP BY 1, 2)
SELECT day, user_id, attempted, solved,
       CASE WHEN attempted > 0 THEN CAST(solved AS DOUBLE) / attempted ELSE 0.0 END AS completion_rate
FROM c
