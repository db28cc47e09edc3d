-- Comment requests: rejected when content is null or over 100 UTF-16 units; the actor's live name.
-- Written for DuckDB over the raw tables.
WITH c AS (SELECT *, content IS NULL OR (length(content) + length(regexp_replace(content, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100 AS bad FROM question_comment)
SELECT c.id, NOT c.bad AS accepted, CASE WHEN c.bad THEN 40000 END AS code, u.userName
FROM c LEFT JOIN (SELECT id, userName FROM oj_user WHERE isDelete = 0) u ON u.id = c.userId
