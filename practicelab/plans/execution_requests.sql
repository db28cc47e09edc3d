-- Code, language and case inputs of each waiting, live submission on a live question.
-- Written for DuckDB over the raw tables.
WITH question_cases AS (
    SELECT id AS questionId, isDelete AS qdel, judgeCase, judgeConfig,
           CASE WHEN json_valid(judgeCase) AND json_type(judgeCase) = 'ARRAY'
                 AND coalesce(list_bool_and(list_transform(json_extract(judgeCase, '$[*]'),
                                                           lambda x: json_type(x) = 'OBJECT')), true)
                THEN list_transform(json_extract(judgeCase, '$[*]'),
                                    lambda x: {'input': json_extract_string(x, '$.input'),
                                               'output': json_extract_string(x, '$.output')})
           END AS cases,
           (CASE WHEN json_valid(judgeConfig) THEN json_type(judgeConfig) END) = 'OBJECT' AS cfgobj,
           CASE WHEN (CASE WHEN json_valid(judgeConfig) AND json_type(judgeConfig) = 'OBJECT'
                           THEN json_type(judgeConfig, '$.timeLimit') END) IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract_string(judgeConfig, '$.timeLimit') AS BIGINT) END AS timeLimit,
           CASE WHEN (CASE WHEN json_valid(judgeConfig) AND json_type(judgeConfig) = 'OBJECT'
                           THEN json_type(judgeConfig, '$.memoryLimit') END) IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract_string(judgeConfig, '$.memoryLimit') AS BIGINT) END AS memoryLimit
    FROM question
)
SELECT s.id AS submissionId, s.code, s.language,
       list_transform(q.cases, lambda c: c.input) AS inputList
FROM question_submit s
JOIN question_cases q ON q.questionId = s.questionId
WHERE s.status = 0 AND s.isDelete = 0 AND q.qdel = 0 AND q.cases IS NOT NULL
