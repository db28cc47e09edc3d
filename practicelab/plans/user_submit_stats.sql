-- Per user: all submission rows and rows whose verdict message is accepted.
-- Written for DuckDB over the raw tables.
SELECT userId, count(*) AS submitQuestionNum, count(*) FILTER (WHERE (CASE WHEN json_valid(judgeInfo) THEN CASE WHEN json_type(judgeInfo) = 'OBJECT' AND json_type(judgeInfo, '$.message') = 'VARCHAR' THEN json_extract_string(judgeInfo, '$.message') END END) = '成功') AS acceptedQuestionNum
FROM question_submit GROUP BY userId
