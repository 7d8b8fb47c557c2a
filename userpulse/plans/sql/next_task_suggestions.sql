-- The five unsolved tasks whose solvers overlap most with those of the tasks a student solved.
WITH solved AS (SELECT DISTINCT user_id, task_id FROM submits WHERE is_solved AND task_id IN (SELECT task_id FROM tasks)),
n AS (SELECT task_id, COUNT(*) AS n FROM solved GROUP BY 1),
pairs AS (
  SELECT a.task_id AS t, b.task_id AS o, COUNT(*) AS c FROM solved a JOIN solved b ON a.user_id = b.user_id AND a.task_id <> b.task_id GROUP BY 1, 2),
close AS (SELECT t, o, c / sqrt(x.n * y.n) AS s FROM pairs JOIN n x ON x.task_id = t JOIN n y ON y.task_id = o),
scores AS (
  SELECT user_id, o AS task_id, SUM(s) AS score FROM solved JOIN close ON t = task_id
  WHERE (user_id, o) NOT IN (SELECT user_id, task_id FROM solved) GROUP BY 1, 2)
SELECT user_id, CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, task_id) AS INTEGER) AS rank, task_id, score
FROM scores QUALIFY rank <= 5
