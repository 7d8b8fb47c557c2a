-- Catalogue task ids listed more than once.
SELECT task_id,
       COUNT(*) AS n_rows,
       COALESCE(list_sort(list_distinct(list(task_level) FILTER (WHERE task_level IS NOT NULL))), []) AS levels,
       (COUNT(DISTINCT task_level) + MAX(CASE WHEN task_level IS NULL THEN 1 ELSE 0 END)) >= 2 AS conflicting
FROM tasks
GROUP BY task_id
HAVING COUNT(*) > 1
