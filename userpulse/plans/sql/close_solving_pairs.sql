WITH solves AS (SELECT user_id, task_id, min(timestamp) AS at FROM submits WHERE is_solved AND task_id > 0 GROUP BY ALL)
SELECT a.user_id, b.user_id AS other_user_id,
  count(*) FILTER (abs(epoch_us(a.at) - epoch_us(b.at)) <= 1800000000) AS close_tasks,
  count(*) AS common_tasks,
  count(*) FILTER (abs(epoch_us(a.at) - epoch_us(b.at)) <= 1800000000 AND a.at < b.at) AS user_first,
  count(*) FILTER (abs(epoch_us(a.at) - epoch_us(b.at)) <= 1800000000 AND b.at < a.at) AS other_first
FROM solves a JOIN solves b ON a.task_id = b.task_id AND a.user_id < b.user_id
GROUP BY ALL
HAVING close_tasks >= 2
