-- Churn rate per observed date by the method of each student's latest payment, refunds aside.
WITH days AS (
  SELECT day, ROW_NUMBER() OVER (ORDER BY day) AS pos, COUNT(*) OVER () AS n
  FROM (SELECT DISTINCT CAST("timestamp" AS DATE) AS day FROM submits)),
active AS (SELECT DISTINCT user_id, pos FROM submits JOIN days ON day = CAST("timestamp" AS DATE) WHERE submit IS NOT NULL),
pay AS (
  SELECT DISTINCT user_id, paid_at, payment_id, replace(lower(replace(COALESCE(method, ''), '_', ' ')), 'карта', 'card') AS method
  FROM payments WHERE amount IS NULL OR amount >= 0),
latest AS (
  SELECT d.day, d.pos, d.n, p.user_id, arg_max(p.method, (p.paid_at, p.payment_id)) AS method
  FROM days d JOIN pay p ON CAST(p.paid_at AS DATE) <= d.day GROUP BY 1, 2, 3, 4),
flags AS (
  SELECT day, n - pos >= 14 AS known, COALESCE(NULLIF(regexp_replace(method, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g'), ''), 'unknown') AS method,
         NOT EXISTS (SELECT 1 FROM active a WHERE a.user_id = l.user_id AND a.pos > l.pos AND a.pos <= l.pos + 14) AS churned
  FROM latest l WHERE EXISTS (SELECT 1 FROM active a WHERE a.user_id = l.user_id AND a.pos <= l.pos))
SELECT day, method, COUNT(*) AS students,
       CASE WHEN known THEN COUNT(*) FILTER (WHERE churned) END AS churned,
       CASE WHEN known THEN COUNT(*) FILTER (WHERE churned) / COUNT(*) END AS churn_rate
FROM flags GROUP BY day, method, known
