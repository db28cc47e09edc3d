-- Code-runner requests for accepted intake submissions whose question has a case list.
-- Written for DuckDB over the raw tables.
WITH claimed AS (
    SELECT * FROM submit_intake QUALIFY row_number() OVER (PARTITION BY id ORDER BY deliveryTime) = 1
),
decided AS (
    SELECT c.*,
           CASE WHEN c.questionId IS NULL OR c.questionId <= 0 THEN 'bad_question_id'
                WHEN c.language IS NULL OR c.language NOT IN ('java', 'cpp', 'go') THEN 'bad_language'
                WHEN q.id IS NULL THEN 'no_live_question' END AS rule
    FROM claimed c LEFT JOIN (SELECT id FROM question WHERE isDelete = 0) q ON q.id = c.questionId
),
question_cases AS (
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
SELECT d.id AS submissionId, d.code, d.language, list_transform(q.cases, lambda c: c.input) AS inputList
FROM decided d JOIN question_cases q ON q.questionId = d.questionId
WHERE d.rule IS NULL AND q.cases IS NOT NULL
