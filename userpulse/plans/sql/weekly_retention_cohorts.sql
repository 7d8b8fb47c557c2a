-- Weekly cohorts by the Monday-started week of each student's first attempt.
WITH uw AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', CAST("timestamp" AS DATE)) AS DATE) AS week FROM submits),
c AS (SELECT user_id, MIN(week) AS cohort_week FROM uw GROUP BY user_id),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY cohort_week),
counts AS (
  SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, uw.week) // 7 AS INTEGER) AS week_offset,
         COUNT(*) AS active_users
  FROM uw JOIN c USING (user_id) GROUP BY 1, 2),
grid AS (
  SELECT cohort_week, cohort_size,
         CAST(unnest(range(0, date_diff('day', cohort_week, (SELECT MAX(week) FROM uw)) // 7 + 1)) AS INTEGER) AS week_offset
  FROM sizes)
SELECT cohort_week, week_offset, cohort_size, COALESCE(active_users, 0) AS active_users,
       CAST(COALESCE(active_users, 0) AS DOUBLE) / cohort_size AS retention
FROM grid LEFT JOIN counts USING (cohort_week, week_offset)
ORDER BY 1, 2
