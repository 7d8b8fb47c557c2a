-- Platform-wide activity per date.
SELECT CAST("timestamp" AS DATE) AS day,
       COUNT(DISTINCT user_id) AS active_users,
       COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE is_solved) AS solved
FROM submits
GROUP BY 1
