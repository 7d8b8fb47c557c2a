-- Recency, frequency and spend over the 90 dates ending 2025-01-30, each scored from 1 to 5.
WITH active AS (
  SELECT user_id, DATE '2025-01-30' - MAX(CAST("timestamp" AS DATE)) AS days_offline,
         COUNT(*) FILTER (WHERE CAST("timestamp" AS DATE) > DATE '2025-01-30' - 90) AS attempts
  FROM submits WHERE submit IS NOT NULL AND CAST("timestamp" AS DATE) <= DATE '2025-01-30' GROUP BY 1),
paid AS (
  SELECT user_id, SUM(amount) AS spend FROM (SELECT DISTINCT payment_id, user_id, paid_at, amount FROM payments)
  WHERE CAST(paid_at AS DATE) > DATE '2025-01-30' - 90 AND CAST(paid_at AS DATE) <= DATE '2025-01-30' GROUP BY 1),
t AS (SELECT user_id, days_offline, attempts, CAST(COALESCE(spend, 0) AS DECIMAL(22, 2)) AS spend FROM active LEFT JOIN paid USING (user_id))
SELECT *,
       CAST(1 + 5 * (RANK() OVER (ORDER BY days_offline DESC) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY attempts) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY spend) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM t
