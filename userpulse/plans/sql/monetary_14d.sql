-- Deduplicated payments summed over the 14 calendar days ending on each observed date.
WITH days AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS day FROM submits),
users AS (SELECT DISTINCT user_id FROM submits),
pay AS (SELECT DISTINCT payment_id, user_id, CAST(paid_at AS DATE) AS pday, amount FROM payments),
spend AS (
  SELECT u.user_id, d.day,
         CAST(COALESCE(SUM(p.amount), 0) AS DECIMAL(22, 2)) AS spend_14d
  FROM users u CROSS JOIN days d
  LEFT JOIN pay p ON p.user_id = u.user_id AND p.pday BETWEEN d.day - 13 AND d.day
  GROUP BY u.user_id, d.day)
SELECT day, user_id, spend_14d FROM spend
