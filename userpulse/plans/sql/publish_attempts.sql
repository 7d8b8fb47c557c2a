-- Every sound attempt once: a positive attempt number and a positive task id of the catalogue.
SELECT DISTINCT submit_id, "timestamp", user_id, task_id, submit, score, is_solved
FROM submits WHERE submit > 0 AND task_id > 0 AND task_id IN (SELECT task_id FROM tasks)
