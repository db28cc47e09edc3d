-- The tag job's counts: failures, questions, tags per user, users before and after exclusion.
-- Written for DuckDB over the raw tables.
WITH outcomes AS (
    SELECT id, userId, questionId, status, createTime, language,
           CASE WHEN json_valid(judgeInfo) THEN json_extract_string(judgeInfo, '$.message') END AS message,
           CASE WHEN json_valid(judgeInfo) THEN json_extract_string(judgeInfo, '$.message') END = '成功' AS isSuccess
    FROM question_submit
    WHERE isDelete = 0
      AND (CASE WHEN json_valid(judgeInfo) AND json_type(judgeInfo) = 'OBJECT'
                THEN json_type(judgeInfo, '$.message') END) = 'VARCHAR'
),
qtags AS (
    SELECT q.id AS questionId, CAST(t.i - 1 AS INTEGER) AS pos, json_extract_string(t.e, '$') AS tag
    FROM question q,
         unnest(CASE WHEN json_valid(q.tags) AND json_type(q.tags) = 'ARRAY'
                     THEN json_extract(q.tags, '$[*]') END) WITH ORDINALITY AS t(e, i)
    WHERE json_type(t.e) = 'VARCHAR'
),
weights AS (
    SELECT o.userId, t.tag, ln(1 + count(*)) AS w
    FROM outcomes o JOIN qtags t USING (questionId)
    WHERE NOT o.isSuccess GROUP BY o.userId, t.tag
),
cand AS (
    SELECT w.userId, t.questionId, round(sum(w.w), 9) AS score
    FROM weights w JOIN qtags t USING (tag) GROUP BY w.userId, t.questionId
),
solved AS (SELECT DISTINCT userId, questionId FROM outcomes WHERE isSuccess),
ranked AS (
    SELECT c.*, rank() OVER (PARTITION BY c.userId ORDER BY c.score DESC) AS rk
    FROM cand c ANTI JOIN solved s USING (userId, questionId)
)
SELECT 'failed_attempts' AS metric, CAST(NULL AS BIGINT) AS userId, count(*) AS value FROM outcomes WHERE NOT isSuccess
UNION ALL SELECT 'questions', NULL, count(*) FROM question
UNION ALL SELECT 'tags_per_user', userId, count(DISTINCT tag) FROM weights GROUP BY userId
UNION ALL SELECT 'users_with_candidates', NULL, count(DISTINCT userId) FROM cand
UNION ALL SELECT 'users_after_exclusion', NULL, count(DISTINCT userId) FROM ranked
