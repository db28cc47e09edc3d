-- References of live rows (and of every reply) to missing or soft-deleted rows.
-- Written for DuckDB over the raw tables.
WITH refs AS (
    SELECT 'question.userId' AS source, id AS rowId, userId AS target, 'u' AS t FROM question WHERE isDelete = 0 AND userId IS NOT NULL
    UNION ALL SELECT 'question_submit.questionId', id, questionId, 'q' FROM question_submit WHERE isDelete = 0 AND questionId IS NOT NULL
    UNION ALL SELECT 'question_submit.userId', id, userId, 'u' FROM question_submit WHERE isDelete = 0 AND userId IS NOT NULL
    UNION ALL SELECT 'question_comment.questionId', id, questionId, 'q' FROM question_comment WHERE isDelete = 0 AND questionId IS NOT NULL
    UNION ALL SELECT 'question_comment.userId', id, userId, 'u' FROM question_comment WHERE isDelete = 0 AND userId IS NOT NULL
    UNION ALL SELECT 'question_comment.parentId', id, parentId, 'c' FROM question_comment WHERE isDelete = 0 AND parentId IS NOT NULL
    UNION ALL SELECT DISTINCT 'judge_execution.submissionId', submissionId, submissionId, 's' FROM judge_execution WHERE submissionId IS NOT NULL
),
targets AS (
    SELECT 'u' AS t, id, isDelete FROM oj_user
    UNION ALL SELECT 'q', id, isDelete FROM question
    UNION ALL SELECT 'c', id, isDelete FROM question_comment
    UNION ALL SELECT 's', id, min(isDelete) FROM (
        SELECT id, isDelete FROM question_submit UNION ALL SELECT id, 0 FROM submit_intake
    ) GROUP BY id
)
SELECT r.source, r.rowId, r.target, CASE WHEN tg.id IS NULL THEN 'missing' ELSE 'deleted' END AS problem
FROM refs r LEFT JOIN targets tg ON tg.t = r.t AND tg.id = r.target
WHERE tg.id IS NULL OR tg.isDelete = 1
