-- Submission search: java, status 2, newest first, page 3 of 10, without submitter ids.
-- Written for DuckDB over the raw tables.
WITH m AS (SELECT * FROM question_submit WHERE isDelete = 0 AND language = 'java' AND status = 2),
p AS (SELECT m.*, row_number() OVER (ORDER BY createTime DESC NULLS LAST, id) AS position FROM m)
SELECT id, language, status, questionId, createTime, (CASE WHEN json_valid(judgeInfo) THEN CASE WHEN json_type(judgeInfo) = 'OBJECT' AND json_type(judgeInfo, '$.message') = 'VARCHAR' THEN json_extract_string(judgeInfo, '$.message') END END) AS message,
       (CASE WHEN json_valid(judgeInfo) THEN CASE WHEN json_type(judgeInfo) = 'OBJECT' AND json_type(judgeInfo, '$.memory') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(judgeInfo, '$.memory') AS BIGINT) END END) AS memory, (CASE WHEN json_valid(judgeInfo) THEN CASE WHEN json_type(judgeInfo) = 'OBJECT' AND json_type(judgeInfo, '$.time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(judgeInfo, '$.time') AS BIGINT) END END) AS "time",
       CAST(position AS INTEGER) AS position, (SELECT count(*) FROM m) AS total
FROM p WHERE position BETWEEN 21 AND 30
