-- Per question: attempts, attempters, solvers, acceptance and difficulty tag.
-- Written for DuckDB over the raw tables.
WITH outcomes AS (
    SELECT id, userId, questionId, status, createTime, language,
           CASE WHEN json_valid(judgeInfo) THEN json_extract_string(judgeInfo, '$.message') END AS message,
           CASE WHEN json_valid(judgeInfo) THEN json_extract_string(judgeInfo, '$.message') END = '成功' AS isSuccess
    FROM question_submit
    WHERE isDelete = 0
      AND (CASE WHEN json_valid(judgeInfo) AND json_type(judgeInfo) = 'OBJECT'
                THEN json_type(judgeInfo, '$.message') END) = 'VARCHAR'
),
qtags AS (
    SELECT q.id AS questionId, CAST(t.i - 1 AS INTEGER) AS pos, json_extract_string(t.e, '$') AS tag
    FROM question q,
         unnest(CASE WHEN json_valid(q.tags) AND json_type(q.tags) = 'ARRAY'
                     THEN json_extract(q.tags, '$[*]') END) WITH ORDINALITY AS t(e, i)
    WHERE json_type(t.e) = 'VARCHAR'
),
diff AS (
    SELECT questionId, arg_min(tag, pos) AS difficulty FROM qtags
    WHERE tag IN ('简单', '中等', '困难') GROUP BY questionId
)
SELECT o.questionId, count(*) AS attempts, count(DISTINCT o.userId) AS attempters,
       count(DISTINCT o.userId) FILTER (WHERE o.isSuccess) AS solvers,
       count(*) FILTER (WHERE o.isSuccess) / count(*) AS acceptance,
       any_value(d.difficulty) AS difficulty
FROM outcomes o LEFT JOIN diff d USING (questionId)
GROUP BY o.questionId
