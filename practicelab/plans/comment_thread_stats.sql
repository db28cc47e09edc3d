-- Per question: live comments, placed roots, orphans, deepest depth and omitted comments.
-- Written for DuckDB over the raw tables.
WITH RECURSIVE live AS (
    SELECT id, questionId, parentId, createTime FROM question_comment WHERE isDelete = 0
),
nodes AS (
    SELECT l.id, l.questionId, CASE WHEN p.id IS NOT NULL THEN l.parentId END AS parent,
           l.parentId IS NOT NULL AND p.id IS NULL AS isOrphan
    FROM live l LEFT JOIN live p ON p.id = l.parentId AND p.questionId = l.questionId
),
placed AS (
    SELECT id, 0 AS depth, isOrphan FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT c.id, t.depth + 1, c.isOrphan FROM nodes c JOIN placed t ON c.parent = t.id
)
SELECT l.questionId, count(*) AS liveComments, count(*) FILTER (WHERE p.depth = 0) AS roots,
       count(*) FILTER (WHERE p.depth = 0 AND p.isOrphan) AS orphans, CAST(max(p.depth) AS INTEGER) AS maxDepth,
       count(*) FILTER (WHERE p.id IS NULL) AS omitted
FROM live l LEFT JOIN placed p ON p.id = l.id GROUP BY l.questionId
