-- Days from a student's first attempt to their first success, per weekly cohort.
WITH users AS (
  SELECT user_id, CAST(MIN("timestamp") AS DATE) AS start, CAST(MIN("timestamp") FILTER (WHERE is_solved) AS DATE) AS solve
  FROM submits GROUP BY 1),
tagged AS (SELECT CAST(date_trunc('week', start) AS DATE) AS cohort_week, solve - start AS took FROM users),
last AS (SELECT CAST(MAX("timestamp") AS DATE) AS last FROM submits),
cohorts AS (SELECT cohort_week, COUNT(*) AS students FROM tagged GROUP BY 1),
grid AS (SELECT cohort_week, students, last, CAST(unnest(range(0, last - cohort_week + 1)) AS INTEGER) AS days FROM cohorts, last)
SELECT cohort_week, days, students,
       (SELECT COUNT(*) FROM tagged t WHERE t.cohort_week = grid.cohort_week AND took = days) AS solved,
       CASE WHEN cohort_week + 6 + days <= last
            THEN (SELECT COUNT(*) FROM tagged t WHERE t.cohort_week = grid.cohort_week AND took <= days) / students END AS solved_share
FROM grid
