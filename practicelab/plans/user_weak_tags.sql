-- Per (user, tag): failed attempts per tag occurrence and ln(1 + F).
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
)
SELECT o.userId, t.tag, count(*) AS failedAttempts, ln(1 + count(*)) AS tagScore
FROM outcomes o JOIN qtags t USING (questionId)
WHERE NOT o.isSuccess
GROUP BY o.userId, t.tag
