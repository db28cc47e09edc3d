-- Per attempted (user, question): the newest ten live attempts and the pair's total.
-- Written for DuckDB over the raw tables.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY userId, questionId ORDER BY createTime DESC, id DESC) AS position,
           count(*) OVER (PARTITION BY userId, questionId) AS total
    FROM question_submit WHERE isDelete = 0
)
SELECT id, userId, questionId, language, status, createTime, (CASE WHEN json_valid(judgeInfo) THEN CASE WHEN json_type(judgeInfo) = 'OBJECT' AND json_type(judgeInfo, '$.memory') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(judgeInfo, '$.memory') AS BIGINT) END END) AS useMemory,
       (CASE WHEN json_valid(judgeInfo) THEN CASE WHEN json_type(judgeInfo) = 'OBJECT' AND json_type(judgeInfo, '$.time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(judgeInfo, '$.time') AS BIGINT) END END) AS useTime, CAST(position AS INTEGER) AS position, total
FROM r WHERE position <= 10
