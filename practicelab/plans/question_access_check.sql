-- Edit and delete requests: allowed when the question is live and the actor its author or an admin.
-- Written for DuckDB over the raw tables.
WITH access AS (
    SELECT a.requestId, a.action, a.questionId,
           CASE WHEN a.questionId IS NULL OR a.questionId <= 0 THEN 40000
                WHEN q.id IS NULL THEN 40400
                WHEN NOT coalesce(a.actorId = q.userId OR adm.id IS NOT NULL, false) THEN 40101 END AS code
    FROM question_action a
    LEFT JOIN (SELECT id, userId FROM question WHERE isDelete = 0) q ON q.id = a.questionId
    LEFT JOIN (SELECT id FROM oj_user WHERE isDelete = 0 AND userRole = 'admin') adm ON adm.id = a.actorId
    WHERE a.action IN ('edit', 'delete')
)
SELECT requestId, action, code IS NULL AS accepted, CAST(code AS INTEGER) AS code FROM access
