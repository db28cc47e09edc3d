-- Public question search: title contains 'ii', tagged '简单', newest first, page 1 of 20.
-- Written for DuckDB over the raw tables.
WITH m AS (
    SELECT * FROM question
    WHERE isDelete = 0
      AND coalesce(contains(lower(title), 'ii'), false)
      AND coalesce(list_contains(list_transform((CASE WHEN json_valid(tags) THEN CASE WHEN json_type(tags) = 'ARRAY' THEN list_transform(json_extract(tags, '$[*]'), lambda e: CASE WHEN json_type(e) = 'NULL' THEN NULL WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') ELSE CAST(e AS VARCHAR) END) END END), lambda x: lower(x)), lower('简单')), false)
),
p AS (SELECT m.*, row_number() OVER (ORDER BY createTime DESC NULLS LAST, id) AS position FROM m)
SELECT p.id, p.title, (CASE WHEN json_valid(p.tags) THEN CASE WHEN json_type(p.tags) = 'ARRAY' THEN list_transform(json_extract(p.tags, '$[*]'), lambda e: CASE WHEN json_type(e) = 'NULL' THEN NULL WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') ELSE CAST(e AS VARCHAR) END) END END) AS tags, p.userId, u.userName AS authorName, p.createTime,
       CAST(p.position AS INTEGER) AS position, (SELECT count(*) FROM m) AS total
FROM p LEFT JOIN (SELECT id, userName FROM oj_user WHERE isDelete = 0) u ON u.id = p.userId
WHERE p.position BETWEEN 1 AND 20
