-- Every question's live submission count and graded accepted count.
-- Written for DuckDB over the raw tables.
WITH c AS (
    SELECT questionId, count(*) AS submitNum,
           count(*) FILTER (WHERE status = 2 AND (CASE WHEN json_valid(judgeInfo) THEN CASE WHEN json_type(judgeInfo) = 'OBJECT' AND json_type(judgeInfo, '$.message') = 'VARCHAR' THEN json_extract_string(judgeInfo, '$.message') END END) = '成功') AS acceptedNum
    FROM question_submit WHERE isDelete = 0 GROUP BY questionId
)
SELECT q.id, coalesce(c.submitNum, 0) AS submitNum, coalesce(c.acceptedNum, 0) AS acceptedNum
FROM question q LEFT JOIN c ON c.questionId = q.id
