-- Question read requests answered with the public view and the live author's name.
-- Written for DuckDB over the raw tables.
SELECT a.requestId, a.questionId, q.title, q.answer, (CASE WHEN coalesce(CASE WHEN json_valid(q.tags) THEN CASE WHEN json_type(q.tags) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(q.tags, '$[*]'), lambda e: json_type(e) = 'VARCHAR')), true) ELSE false END END, false) THEN list_transform(json_extract(q.tags, '$[*]'), lambda e: json_extract_string(e, '$')) END) AS tags,
       (CASE WHEN json_valid(q.judgeConfig) THEN CASE WHEN json_type(q.judgeConfig) = 'OBJECT' AND json_type(q.judgeConfig, '$.timeLimit') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(q.judgeConfig, '$.timeLimit') AS BIGINT) END END) AS timeLimit, (CASE WHEN json_valid(q.judgeConfig) THEN CASE WHEN json_type(q.judgeConfig) = 'OBJECT' AND json_type(q.judgeConfig, '$.memoryLimit') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(q.judgeConfig, '$.memoryLimit') AS BIGINT) END END) AS memoryLimit,
       u.userName AS authorName
FROM question_action a
JOIN question q ON q.id = a.questionId AND q.isDelete = 0
LEFT JOIN oj_user u ON u.id = q.userId AND u.isDelete = 0
WHERE a.action = 'get' AND a.questionId > 0
