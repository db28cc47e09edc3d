-- The ten users with the most accepted submissions, ties by userId, with live display names.
-- Written for DuckDB over the raw tables.
WITH stats AS (
    SELECT userId, count(*) AS submitQuestionNum, count(*) FILTER (WHERE (CASE WHEN json_valid(judgeInfo) THEN CASE WHEN json_type(judgeInfo) = 'OBJECT' AND json_type(judgeInfo, '$.message') = 'VARCHAR' THEN json_extract_string(judgeInfo, '$.message') END END) = '成功') AS acceptedQuestionNum
    FROM question_submit GROUP BY userId
),
top AS (SELECT * FROM stats ORDER BY acceptedQuestionNum DESC, userId LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY t.acceptedQuestionNum DESC, t.userId) AS INTEGER) AS position,
       t.userId, u.userName, t.submitQuestionNum, t.acceptedQuestionNum
FROM top t LEFT JOIN (SELECT id, userName FROM oj_user WHERE isDelete = 0) u ON u.id = t.userId
