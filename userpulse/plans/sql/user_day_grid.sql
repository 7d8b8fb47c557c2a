-- Every user x every observed date, with whether the user was active.
WITH days AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS day FROM submits),
     users AS (SELECT DISTINCT user_id FROM submits)
SELECT u.user_id, d.day,
       EXISTS (SELECT 1 FROM submits s WHERE s.user_id = u.user_id AND CAST(s."timestamp" AS DATE) = d.day) AS active
FROM users u CROSS JOIN days d
