-- Question snapshot after valid, authorised edits; per field the latest non-null value wins.
-- Written for DuckDB over the raw tables.
WITH e AS (SELECT DISTINCT * FROM question_edit),
ok AS (
    SELECT e.*
    FROM e
    JOIN (SELECT id, userId FROM question WHERE isDelete = 0) q ON q.id = e.id
    LEFT JOIN (SELECT id AS aid FROM oj_user WHERE isDelete = 0 AND userRole = 'admin') a ON a.aid = e.actorId
    WHERE (CASE WHEN (tags IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(tags) THEN CASE WHEN json_type(tags) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(tags, '$[*]'), lambda e: json_type(e) = 'VARCHAR')), true) ELSE false END END, false)) OR (judgeCase IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(judgeCase) THEN CASE WHEN json_type(judgeCase) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(judgeCase, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true) ELSE false END END, false)) OR (judgeConfig IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(judgeConfig) THEN json_type(judgeConfig) = 'OBJECT' END, false)) THEN 'bad_json'
         WHEN (NOT (title IS NULL OR regexp_full_match(title, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (length(title) + length(regexp_replace(title, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 80) THEN 'title_long'
         WHEN (NOT (content IS NULL OR regexp_full_match(content, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (length(content) + length(regexp_replace(content, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 8192) THEN 'content_long'
         WHEN (NOT (answer IS NULL OR regexp_full_match(answer, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (length(answer) + length(regexp_replace(answer, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 8192) THEN 'answer_long'
         WHEN (NOT (judgeCase IS NULL OR regexp_full_match(judgeCase, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (length(judgeCase) + length(regexp_replace(judgeCase, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 8192) THEN 'cases_long'
         WHEN (NOT (judgeConfig IS NULL OR regexp_full_match(judgeConfig, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (length(judgeConfig) + length(regexp_replace(judgeConfig, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 8192) THEN 'config_long'
    END) IS NULL AND (e.actorId = q.userId OR a.aid IS NOT NULL)
),
m AS (
    SELECT id, arg_max(title, seq) FILTER (WHERE title IS NOT NULL) AS title, arg_max(content, seq) FILTER (WHERE content IS NOT NULL) AS content, arg_max(tags, seq) FILTER (WHERE tags IS NOT NULL) AS tags, arg_max(answer, seq) FILTER (WHERE answer IS NOT NULL) AS answer, arg_max(judgeCase, seq) FILTER (WHERE judgeCase IS NOT NULL) AS judgeCase, arg_max(judgeConfig, seq) FILTER (WHERE judgeConfig IS NOT NULL) AS judgeConfig,
           arg_max(editTime, seq) AS editTime
    FROM ok GROUP BY id
)
SELECT q.id, coalesce(m.title, q.title) AS title, coalesce(m.content, q.content) AS content, coalesce(m.tags, q.tags) AS tags, coalesce(m.answer, q.answer) AS answer, coalesce(m.judgeCase, q.judgeCase) AS judgeCase, coalesce(m.judgeConfig, q.judgeConfig) AS judgeConfig, coalesce(m.editTime, q.updateTime) AS updateTime
FROM question q LEFT JOIN m ON m.id = q.id
