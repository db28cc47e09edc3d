-- Submissions with judgeInfo classified and decoded, and language validity.
-- Written for DuckDB over the raw tables.
SELECT id,
       CASE WHEN judgeInfo IS NULL THEN 'missing'
            WHEN NOT coalesce(CASE WHEN json_valid(judgeInfo) THEN json_type(judgeInfo) = 'OBJECT' END, false) THEN 'malformed'
            WHEN (CASE WHEN json_valid(judgeInfo) THEN len(json_keys(judgeInfo)) END) = 0 THEN 'empty'
            WHEN (CASE WHEN json_valid(judgeInfo) THEN CASE WHEN json_type(judgeInfo) = 'OBJECT' AND json_type(judgeInfo, '$.message') = 'VARCHAR' THEN json_extract_string(judgeInfo, '$.message') END END) IS NOT NULL THEN 'verdict'
            ELSE 'partial' END AS infoState,
       (CASE WHEN json_valid(judgeInfo) THEN CASE WHEN json_type(judgeInfo) = 'OBJECT' AND json_type(judgeInfo, '$.message') = 'VARCHAR' THEN json_extract_string(judgeInfo, '$.message') END END) AS message,
       (CASE WHEN json_valid(judgeInfo) THEN CASE WHEN json_type(judgeInfo) = 'OBJECT' AND json_type(judgeInfo, '$.memory') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(judgeInfo, '$.memory') AS BIGINT) END END) AS memory,
       (CASE WHEN json_valid(judgeInfo) THEN CASE WHEN json_type(judgeInfo) = 'OBJECT' AND json_type(judgeInfo, '$.time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(judgeInfo, '$.time') AS BIGINT) END END) AS "time",
       coalesce(language IN ('java', 'cpp', 'go'), false) AS languageValid
FROM question_submit
