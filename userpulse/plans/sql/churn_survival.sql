-- Share of students still present after each number of days, allowing for open lifetimes.
WITH days AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS day FROM submits),
spans AS (
  SELECT user_id, MIN(CAST("timestamp" AS DATE)) AS first, MAX(CAST("timestamp" AS DATE)) AS last
  FROM submits WHERE submit IS NOT NULL GROUP BY 1),
lives AS (
  SELECT last - first AS lifetime, (SELECT COUNT(*) FROM days WHERE day > last) >= 14 AS churned FROM spans),
steps AS (SELECT CAST(unnest(range(0, (SELECT MAX(lifetime) FROM lives) + 1)) AS INTEGER) AS days),
counts AS (
  SELECT days, (SELECT COUNT(*) FROM lives WHERE lifetime >= days) AS at_risk,
         (SELECT COUNT(*) FROM lives WHERE lifetime = days AND churned) AS churned
  FROM steps)
SELECT days, at_risk, churned, product(1 - churned / at_risk) OVER (ORDER BY days) AS survival FROM counts
