-- Submission snapshot after the judge's verdicts: waiting live rows with a verdict become graded.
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
    SELECT submissionId, replyTime, count(*) AS copies, any_value(outputList) AS outputList,
           any_value(memory) AS memory, any_value("time") AS t
    FROM replies GROUP BY ALL
),
first_reply AS (
    SELECT * FROM per_time
    QUALIFY row_number() OVER (PARTITION BY submissionId ORDER BY replyTime) = 1
),
joined AS (
    SELECT s.id AS submissionId, f.copies, f.outputList, q.*,
           CASE WHEN s.language = 'java' THEN coalesce(f.memory, 0) ELSE f.memory END AS mem,
           CASE WHEN s.language = 'java' THEN coalesce(f.t, 0) ELSE f.t END AS tm,
           CASE WHEN s.language = 'java' THEN 10000 ELSE 0 END AS allowance
    FROM question_submit s
    JOIN first_reply f ON f.submissionId = s.id
    LEFT JOIN question_cases q ON q.questionId = s.questionId
    WHERE s.isDelete = 0 AND s.status = 0
),
mismatch AS (
    SELECT *,
           CASE WHEN cases IS NOT NULL AND outputList IS NOT NULL AND len(outputList) = len(cases)
                THEN coalesce(list_filter(list_transform(range(1, len(cases) + 1), lambda i:
                        CASE WHEN cases[i].output IS NULL THEN 2
                             WHEN outputList[i] IS NULL OR outputList[i] <> cases[i].output THEN 1
                             ELSE 0 END), lambda c: c <> 0)[1], 0)
           END AS mm
    FROM joined
),
verdicts AS (
    SELECT submissionId, mem, tm,
           CASE WHEN qdel IS NULL OR qdel <> 0 THEN NULL
                WHEN copies > 1 THEN NULL
                WHEN cases IS NULL THEN NULL
                WHEN outputList IS NULL THEN NULL
                WHEN len(outputList) <> len(cases) THEN '答案错误'
                WHEN mm = 2 THEN NULL
                WHEN mm = 1 THEN '答案错误'
                WHEN judgeConfig IS NOT NULL AND NOT coalesce(cfgobj, false) THEN NULL
                WHEN mem IS NULL OR memoryLimit IS NULL THEN NULL
                WHEN mem > memoryLimit THEN '内存溢出'
                WHEN tm IS NULL OR timeLimit IS NULL THEN NULL
                WHEN tm - allowance > timeLimit THEN '超时'
                ELSE '成功' END AS message
    FROM mismatch
),
graded AS (SELECT submissionId, message, mem AS memory, tm AS t FROM verdicts WHERE message IS NOT NULL)
SELECT s.id,
       CASE WHEN g.submissionId IS NOT NULL THEN 2 ELSE s.status END AS status,
       CASE WHEN g.submissionId IS NOT NULL THEN g.message ELSE (CASE WHEN json_valid(s.judgeInfo) THEN CASE WHEN json_type(s.judgeInfo) = 'OBJECT' AND json_type(s.judgeInfo, '$.message') = 'VARCHAR' THEN json_extract_string(s.judgeInfo, '$.message') END END) END AS message,
       CASE WHEN g.submissionId IS NOT NULL THEN g.memory ELSE (CASE WHEN json_valid(s.judgeInfo) THEN CASE WHEN json_type(s.judgeInfo) = 'OBJECT' AND json_type(s.judgeInfo, '$.memory') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(s.judgeInfo, '$.memory') AS BIGINT) END END) END AS memory,
       CASE WHEN g.submissionId IS NOT NULL THEN g.t ELSE (CASE WHEN json_valid(s.judgeInfo) THEN CASE WHEN json_type(s.judgeInfo) = 'OBJECT' AND json_type(s.judgeInfo, '$.time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(s.judgeInfo, '$.time') AS BIGINT) END END) END AS "time"
FROM question_submit s LEFT JOIN graded g ON g.submissionId = s.id AND s.isDelete = 0 AND s.status = 0
