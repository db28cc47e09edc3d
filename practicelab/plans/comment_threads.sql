-- Per question the forest of live comments: root, depth, path and placed children.
-- Written for DuckDB over the raw tables.
WITH RECURSIVE live AS (
    SELECT id, questionId, parentId, createTime FROM question_comment WHERE isDelete = 0
),
nodes AS (
    SELECT l.id, l.questionId, l.createTime, CASE WHEN p.id IS NOT NULL THEN l.parentId END AS parent,
           l.parentId IS NOT NULL AND p.id IS NULL AS isOrphan
    FROM live l LEFT JOIN live p ON p.id = l.parentId AND p.questionId = l.questionId
),
placed AS (
    SELECT id, questionId, id AS rootId, 0 AS depth, [id] AS path, isOrphan FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT c.id, c.questionId, t.rootId, t.depth + 1, list_append(t.path, c.id), c.isOrphan
    FROM nodes c JOIN placed t ON c.parent = t.id
),
children AS (
    SELECT parent AS id, list(id ORDER BY createTime, id) AS childIds
    FROM nodes WHERE parent IS NOT NULL AND id IN (SELECT id FROM placed) GROUP BY parent
)
SELECT p.id, p.questionId, p.rootId, CAST(p.depth AS INTEGER) AS depth, p.path, p.isOrphan,
       coalesce(c.childIds, CAST([] AS BIGINT[])) AS childIds
FROM placed p LEFT JOIN children c ON c.id = p.id
