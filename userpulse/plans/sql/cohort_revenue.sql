-- Net payments per weekly cohort and week offset, with the running total per cohort student.
WITH uw AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', CAST("timestamp" AS DATE)) AS DATE) AS week FROM submits),
c AS (SELECT user_id, MIN(week) AS cohort_week FROM uw GROUP BY user_id),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY cohort_week),
pay AS (SELECT DISTINCT payment_id, user_id, paid_at, amount FROM payments),
rev AS (
  SELECT c.cohort_week,
         GREATEST(CAST(date_diff('day', c.cohort_week,
                  CAST(date_trunc('week', CAST(p.paid_at AS DATE)) AS DATE)) // 7 AS INTEGER), 0) AS week_offset,
         SUM(p.amount) AS revenue
  FROM pay p JOIN c USING (user_id) GROUP BY 1, 2),
last AS (
  SELECT MAX(week) AS week FROM (
    SELECT MAX(week) AS week FROM uw UNION ALL SELECT MAX(cohort_week + 7 * week_offset) FROM rev)),
grid AS (
  SELECT cohort_week, CAST(unnest(range(0, date_diff('day', cohort_week, last.week) // 7 + 1)) AS INTEGER) AS week_offset
  FROM sizes, last)
SELECT g.cohort_week, g.week_offset, s.cohort_size,
       CAST(COALESCE(r.revenue, 0) AS DECIMAL(22, 2)) AS revenue,
       CAST(SUM(COALESCE(r.revenue, 0)) OVER (PARTITION BY g.cohort_week ORDER BY g.week_offset) AS DECIMAL(22, 2))
         AS cumulative_revenue,
       CAST(SUM(COALESCE(r.revenue, 0)) OVER (PARTITION BY g.cohort_week ORDER BY g.week_offset) AS DOUBLE)
         / s.cohort_size AS revenue_per_student
FROM grid g JOIN sizes s USING (cohort_week) LEFT JOIN rev r USING (cohort_week, week_offset)
ORDER BY 1, 2
