-- Per task and Monday-started week: attempts, students trying and solving it, solve rate, its change, and the rate of tasks at the same catalogue level.
WITH tu AS (
  SELECT task_id, CAST(date_trunc('week', CAST("timestamp" AS DATE)) AS DATE) AS week, user_id,
         COUNT(*) AS n, COUNT(*) FILTER (WHERE is_solved) AS s
  FROM submits GROUP BY 1, 2, 3),
tw AS (
  SELECT task_id, week, CAST(SUM(n) AS BIGINT) AS attempts, COUNT(*) AS attempters,
         COUNT(*) FILTER (WHERE s > 0) AS solvers
  FROM tu GROUP BY 1, 2),
lv AS (SELECT task_id, MIN(task_level) AS task_level FROM tasks GROUP BY 1 HAVING MIN(task_level) = MAX(task_level)),
tl AS (SELECT tw.*, lv.task_level FROM tw LEFT JOIN lv USING (task_id))
SELECT a.task_id, a.week, a.attempts, a.attempters, a.solvers,
       a.solvers / a.attempters AS solve_rate,
       a.solvers / a.attempters - b.solvers / b.attempters AS solve_rate_change,
       a.task_level,
       (SELECT SUM(c.solvers) / SUM(c.attempters) FROM tl c WHERE c.week = a.week AND c.task_level = a.task_level) AS level_solve_rate
FROM tl a LEFT JOIN tl b ON b.task_id = a.task_id AND b.week = a.week - 7
ORDER BY 1, 2
