-- Whether each distinct recorded reply matches the expected outputs exactly and in order.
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
),
replies AS (SELECT DISTINCT * FROM judge_execution),
per_time AS (
    SELECT submissionId, replyTime, count(*) AS copies, any_value(outputList) AS outputList
    FROM replies GROUP BY ALL
)
SELECT p.submissionId, p.replyTime,
       CASE WHEN p.copies > 1 OR p.outputList IS NULL OR q.cases IS NULL THEN NULL
            ELSE len(p.outputList) = len(q.cases)
                 AND coalesce(list_bool_and(list_transform(range(1, len(q.cases) + 1),
                         lambda i: coalesce(p.outputList[i] = q.cases[i].output, false))), true)
       END AS outputsMatch
FROM per_time p
JOIN question_submit s ON s.id = p.submissionId
LEFT JOIN question_cases q ON q.questionId = s.questionId
