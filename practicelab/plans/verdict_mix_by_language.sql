-- Share of each stored verdict per language among graded live submissions.
-- Written for DuckDB over the raw tables.
WITH graded AS (
    SELECT language, (CASE WHEN json_valid(judgeInfo) THEN CASE WHEN json_type(judgeInfo) = 'OBJECT' AND json_type(judgeInfo, '$.message') = 'VARCHAR' THEN json_extract_string(judgeInfo, '$.message') END END) AS message FROM question_submit WHERE isDelete = 0 AND status = 2
),
counts AS (SELECT language, message, count(*) AS submissions FROM graded WHERE message IS NOT NULL GROUP BY ALL)
SELECT language, message, submissions, submissions / sum(submissions) OVER (PARTITION BY language) AS share FROM counts
