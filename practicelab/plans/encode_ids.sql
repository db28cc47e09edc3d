-- Dense 0-based codes of user and question ids: most outcomes first, ties by id text.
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
u AS (SELECT userId AS id, count(*) AS outcomes FROM outcomes WHERE userId IS NOT NULL GROUP BY userId),
q AS (SELECT questionId AS id, count(*) AS outcomes FROM outcomes WHERE questionId IS NOT NULL GROUP BY questionId)
SELECT 'user' AS kind, id, CAST(row_number() OVER (ORDER BY outcomes DESC, CAST(id AS VARCHAR)) - 1 AS INTEGER) AS idx, outcomes FROM u
UNION ALL
SELECT 'question', id, CAST(row_number() OVER (ORDER BY outcomes DESC, CAST(id AS VARCHAR)) - 1 AS INTEGER), outcomes FROM q
