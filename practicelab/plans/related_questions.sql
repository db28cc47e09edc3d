-- Per live question, the ten live ones with the highest share of common solvers.
-- Written for DuckDB over the raw tables.
WITH solved AS (
    SELECT userId, questionId FROM (WITH outcomes AS (
    SELECT id, userId, questionId, status, createTime, language,
           CASE WHEN json_valid(judgeInfo) THEN json_extract_string(judgeInfo, '$.message') END AS message,
           CASE WHEN json_valid(judgeInfo) THEN json_extract_string(judgeInfo, '$.message') END = '成功' AS isSuccess
    FROM question_submit
    WHERE isDelete = 0
      AND (CASE WHEN json_valid(judgeInfo) AND json_type(judgeInfo) = 'OBJECT'
                THEN json_type(judgeInfo, '$.message') END) = 'VARCHAR'
)
SELECT DISTINCT userId, questionId, 1 AS rating FROM outcomes WHERE isSuccess AND status = 2)
    WHERE questionId IN (SELECT id FROM question WHERE isDelete = 0)
),
solvers AS (SELECT questionId, count(*) AS n FROM solved GROUP BY questionId),
pairs AS (
    SELECT a.questionId, b.questionId AS relatedId, count(*) AS solvedBoth
    FROM solved a JOIN solved b ON a.userId = b.userId AND a.questionId <> b.questionId
    GROUP BY ALL
),
likened AS (
    SELECT p.*, p.solvedBoth / (x.n + y.n - p.solvedBoth) AS similarity
    FROM pairs p JOIN solvers x ON x.questionId = p.questionId JOIN solvers y ON y.questionId = p.relatedId
)
SELECT questionId, relatedId, CAST(row_number() OVER (PARTITION BY questionId ORDER BY similarity DESC, relatedId) AS INTEGER) AS position,
       solvedBoth, similarity
FROM likened
QUALIFY position <= 10
