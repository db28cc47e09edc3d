-- Public user search: role 'user', name contains 'tree', oldest first, page 1 of 20.
-- Written for DuckDB over the raw tables.
WITH m AS (
    SELECT * FROM oj_user
    WHERE isDelete = 0 AND userRole = 'user' AND coalesce(contains(lower(userName), 'tree'), false)
),
p AS (SELECT m.*, row_number() OVER (ORDER BY createTime ASC NULLS FIRST, id) AS position FROM m)
SELECT id, userName, userAvatar, userProfile, userRole, createTime, CAST(position AS INTEGER) AS position,
       (SELECT count(*) FROM m) AS total
FROM p WHERE position BETWEEN 1 AND 20
