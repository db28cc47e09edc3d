-- Per tag: questions carrying it, attempts, accepted attempts, attempters and solvers.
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
qt AS (SELECT DISTINCT questionId, tag FROM qtags),
carried AS (SELECT tag, count(*) AS questions FROM qt GROUP BY tag),
act AS (
    SELECT qt.tag, count(*) AS attempts, count(*) FILTER (WHERE o.isSuccess) AS accepted,
           count(DISTINCT o.userId) AS attempters, count(DISTINCT o.userId) FILTER (WHERE o.isSuccess) AS solvers
    FROM outcomes o JOIN qt USING (questionId) GROUP BY qt.tag
)
SELECT c.tag, c.questions, coalesce(a.attempts, 0) AS attempts, coalesce(a.accepted, 0) AS accepted,
       coalesce(a.attempters, 0) AS attempters, coalesce(a.solvers, 0) AS solvers
FROM carried c LEFT JOIN act a USING (tag)
