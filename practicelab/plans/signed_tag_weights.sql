-- Per (user, tag): 0.7 ln(1 + strict failures) - 0.3 ln(1 + distinct strict solves).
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
per_pair AS (
    SELECT userId, questionId,
           count(*) FILTER (WHERE NOT (isSuccess AND status = 2)) AS f,
           max(CASE WHEN isSuccess AND status = 2 THEN 1 ELSE 0 END) AS s
    FROM outcomes GROUP BY userId, questionId
),
agg AS (
    SELECT p.userId, t.tag, sum(p.f) AS failures, sum(p.s) AS solved
    FROM per_pair p JOIN qtags t USING (questionId) GROUP BY p.userId, t.tag
)
SELECT userId, tag, CAST(failures AS BIGINT) AS failures, CAST(solved AS BIGINT) AS solved,
       0.7 * ln(1 + failures) - 0.3 * ln(1 + solved) AS tagScore
FROM agg WHERE failures + solved >= 1
