-- Per user: attempts, questions tried and solved, strict solves, activity span, languages.
-- Written for DuckDB over the raw tables.
WITH outcomes AS (
    SELECT id, userId, questionId, status, createTime, language,
           CASE WHEN json_valid(judgeInfo) THEN json_extract_string(judgeInfo, '$.message') END AS message,
           CASE WHEN json_valid(judgeInfo) THEN json_extract_string(judgeInfo, '$.message') END = '成功' AS isSuccess
    FROM question_submit
    WHERE isDelete = 0
      AND (CASE WHEN json_valid(judgeInfo) AND json_type(judgeInfo) = 'OBJECT'
                THEN json_type(judgeInfo, '$.message') END) = 'VARCHAR'
)
SELECT userId, count(*) AS attempts, count(DISTINCT questionId) AS attempted,
       count(DISTINCT questionId) FILTER (WHERE isSuccess) AS solved,
       count(DISTINCT questionId) FILTER (WHERE isSuccess AND status = 2) AS strictSolved,
       min(createTime) AS firstAttempt, max(createTime) AS lastAttempt,
       list_sort(list(DISTINCT language)) AS languages
FROM outcomes GROUP BY userId
