-- Dates whose active-student count is below half the median of the previous four same-weekday counts.
WITH bounds AS (
  SELECT MIN(CAST("timestamp" AS DATE)) AS lo, MAX(CAST("timestamp" AS DATE)) AS hi FROM submits),
days AS (
  SELECT CAST(d AS DATE) AS day FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)),
counts AS (
  SELECT CAST("timestamp" AS DATE) AS day, COUNT(DISTINCT user_id) AS active_users FROM submits GROUP BY 1),
per_day AS (
  SELECT days.day, COALESCE(counts.active_users, 0) AS active_users FROM days LEFT JOIN counts USING (day)),
b AS (
  SELECT day, active_users,
         MEDIAN(active_users) OVER (PARTITION BY dayofweek(day) ORDER BY day
                                   ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS baseline
  FROM per_day)
SELECT day, active_users, CAST(baseline AS DOUBLE) AS baseline,
       CASE WHEN baseline IS NULL OR baseline = 0 THEN NULL ELSE active_users / CAST(baseline AS DOUBLE) END AS ratio,
       COALESCE(active_users < 0.5 * baseline, FALSE) AS alert
FROM b
ORDER BY 1
