-- Tasks tried and solved per student and topic; a topic is a tag in one spelling.
WITH tags AS (SELECT task_id, unnest(task_tags) AS tag FROM tasks),
topics AS (
  SELECT DISTINCT task_id, lower(regexp_replace(
    translate(tag, 'ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz'),
    '^[\s\x{A0}\x{3000}]+|[\s\x{A0}\x{3000}]+$', '', 'g')) AS topic
  FROM tags WHERE tag IS NOT NULL)
SELECT user_id, topic, COUNT(DISTINCT task_id) AS tasks_tried, COUNT(DISTINCT task_id) FILTER (WHERE is_solved) AS tasks_solved,
       COUNT(DISTINCT task_id) FILTER (WHERE is_solved) / COUNT(DISTINCT task_id) AS mastery
FROM submits JOIN topics USING (task_id) WHERE topic <> '' GROUP BY 1, 2
