WITH made AS (SELECT DISTINCT user_id, timestamp FROM submits WHERE submit IS NOT NULL),
ordered AS (SELECT *, lead(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS following FROM made)
SELECT user_id, timestamp AS silent_since, timestamp + INTERVAL 14 DAY AS alert_at
FROM ordered
WHERE (following IS NULL OR following > timestamp + INTERVAL 14 DAY)
  AND timestamp + INTERVAL 14 DAY <= (SELECT max(timestamp) FROM submits)
