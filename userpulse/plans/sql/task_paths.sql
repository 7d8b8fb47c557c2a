WITH RECURSIVE
solves AS (
  SELECT user_id, task_id, min((timestamp, submit_id)) AS first
  FROM submits WHERE is_solved AND task_id > 0 GROUP BY ALL
),
active AS (SELECT DISTINCT user_id, timestamp::DATE AS day FROM submits WHERE submit IS NOT NULL),
days AS (SELECT day, lead(day, 14) OVER (ORDER BY day) AS until FROM (SELECT DISTINCT timestamp::DATE AS day FROM submits)),
dated AS (
  SELECT s.user_id, s.task_id, s.first, d.until IS NOT NULL AS followed,
    d.until IS NOT NULL AND NOT EXISTS (SELECT 1 FROM active a WHERE a.user_id = s.user_id AND a.day > d.day AND a.day <= d.until) AS churned
  FROM solves s JOIN days d ON d.day = s.first[1]::DATE
),
taken AS (
  SELECT [task_id] AS path, user_id, first, followed, churned FROM dated
  UNION ALL
  SELECT path, user_id, first, followed, churned FROM (
    SELECT list_append(t.path, d.task_id) AS path, d.user_id, d.first, d.followed, d.churned,
      count(*) OVER (PARTITION BY list_append(t.path, d.task_id)) AS n
    FROM taken t JOIN dated d ON d.user_id = t.user_id AND d.first > t.first
  ) WHERE n / (SELECT count(DISTINCT user_id) FROM solves) >= 0.01
)
SELECT path, count(*) AS students, count(*) FILTER (followed) AS followed, count(*) FILTER (churned) AS churned,
  count(*) FILTER (churned) / nullif(count(*) FILTER (followed), 0) AS churn_rate
FROM taken GROUP BY path
HAVING count(*) / (SELECT count(DISTINCT user_id) FROM solves) >= 0.01
