-- User snapshot after authorised profile edits; roles change only by an admin editing someone else.
-- Written for DuckDB over the raw tables.
WITH e AS (SELECT DISTINCT * FROM user_edit),
ok AS (
    SELECT e.seq, e.id, e.editTime, e.userName, e.userAvatar, e.userProfile,
           CASE WHEN a.aid IS NOT NULL AND e.actorId <> e.id THEN e.userRole END AS userRole
    FROM e
    JOIN (SELECT id FROM oj_user WHERE isDelete = 0) t ON t.id = e.id
    LEFT JOIN (SELECT id AS aid FROM oj_user WHERE isDelete = 0 AND userRole = 'admin') a ON a.aid = e.actorId
    WHERE e.actorId = e.id OR a.aid IS NOT NULL
),
m AS (
    SELECT id, arg_max(userName, seq) FILTER (WHERE userName IS NOT NULL) AS userName, arg_max(userAvatar, seq) FILTER (WHERE userAvatar IS NOT NULL) AS userAvatar, arg_max(userProfile, seq) FILTER (WHERE userProfile IS NOT NULL) AS userProfile, arg_max(userRole, seq) FILTER (WHERE userRole IS NOT NULL) AS userRole,
           arg_max(editTime, seq) AS editTime
    FROM ok GROUP BY id
)
SELECT u.id, coalesce(m.userName, u.userName) AS userName, coalesce(m.userAvatar, u.userAvatar) AS userAvatar, coalesce(m.userProfile, u.userProfile) AS userProfile, coalesce(m.userRole, u.userRole) AS userRole, coalesce(m.editTime, u.updateTime) AS updateTime
FROM oj_user u LEFT JOIN m ON m.id = u.id
