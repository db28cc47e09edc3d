-- The catalogue after new questions, edits and deletes in the order of their requests: a question takes
-- requests from its own draft on until its first allowed delete.
-- Written for DuckDB over the raw tables; "made" is a request's place in the order.
WITH drafts AS (
    SELECT * FROM question_draft
    WHERE draftId NOT IN (SELECT id FROM question)
      AND (CASE WHEN (tags IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(tags) THEN CASE WHEN json_type(tags) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(tags, '$[*]'), lambda e: json_type(e) = 'VARCHAR')), true) ELSE false END END, false)) OR (judgeCase IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(judgeCase) THEN CASE WHEN json_type(judgeCase) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(judgeCase, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true) ELSE false END END, false)) OR (judgeConfig IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(judgeConfig) THEN json_type(judgeConfig) = 'OBJECT' END, false)) THEN 'bad_json'
         WHEN (title IS NULL OR regexp_full_match(title, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) OR (content IS NULL OR regexp_full_match(content, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) OR (tags IS NULL OR regexp_full_match(tags, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'required'
         WHEN (NOT (title IS NULL OR regexp_full_match(title, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (length(title) + length(regexp_replace(title, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 80) THEN 'title_long'
         WHEN (NOT (content IS NULL OR regexp_full_match(content, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (length(content) + length(regexp_replace(content, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 8192) THEN 'content_long'
         WHEN (NOT (answer IS NULL OR regexp_full_match(answer, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (length(answer) + length(regexp_replace(answer, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 8192) THEN 'answer_long'
         WHEN (NOT (judgeCase IS NULL OR regexp_full_match(judgeCase, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (length(judgeCase) + length(regexp_replace(judgeCase, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 8192) THEN 'cases_long'
         WHEN (NOT (judgeConfig IS NULL OR regexp_full_match(judgeConfig, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (length(judgeConfig) + length(regexp_replace(judgeConfig, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 8192) THEN 'config_long'
    END) IS NULL
),
catalogue AS (
    SELECT id, false AS isNew, isDelete, userId, title, content, tags, answer, judgeCase, judgeConfig, updateTime, (TIMESTAMPTZ '0001-01-01 00:00:00+00', 0, 0::BIGINT) AS born FROM question
    UNION ALL
    SELECT draftId, true, 0, actorId, title, content, tags, answer, judgeCase, judgeConfig, requestTime, (requestTime::TIMESTAMPTZ, 0, draftId) FROM drafts
),
admins AS (SELECT id FROM oj_user WHERE isDelete = 0 AND userRole = 'admin'),
ended AS (
    SELECT a.questionId AS id, min((a.requestTime::TIMESTAMPTZ, 2, a.requestId)) AS made
    FROM question_action a JOIN catalogue c ON c.id = a.questionId
    WHERE a.action = 'delete' AND a.questionId > 0 AND c.isDelete = 0 AND (a.requestTime::TIMESTAMPTZ, 2, a.requestId) > c.born
      AND (a.actorId = c.userId OR a.actorId IN (FROM admins))
    GROUP BY a.questionId
),
edits AS (
    SELECT e.*, (e.editTime::TIMESTAMPTZ, 1, e.seq) AS made
    FROM (SELECT DISTINCT * FROM question_edit) e
    WHERE (CASE WHEN (tags IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(tags) THEN CASE WHEN json_type(tags) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(tags, '$[*]'), lambda e: json_type(e) = 'VARCHAR')), true) ELSE false END END, false)) OR (judgeCase IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(judgeCase) THEN CASE WHEN json_type(judgeCase) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(judgeCase, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true) ELSE false END END, false)) OR (judgeConfig IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(judgeConfig) THEN json_type(judgeConfig) = 'OBJECT' END, false)) THEN 'bad_json'
         WHEN (NOT (title IS NULL OR regexp_full_match(title, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (length(title) + length(regexp_replace(title, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 80) THEN 'title_long'
         WHEN (NOT (content IS NULL OR regexp_full_match(content, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (length(content) + length(regexp_replace(content, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 8192) THEN 'content_long'
         WHEN (NOT (answer IS NULL OR regexp_full_match(answer, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (length(answer) + length(regexp_replace(answer, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 8192) THEN 'answer_long'
         WHEN (NOT (judgeCase IS NULL OR regexp_full_match(judgeCase, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (length(judgeCase) + length(regexp_replace(judgeCase, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 8192) THEN 'cases_long'
         WHEN (NOT (judgeConfig IS NULL OR regexp_full_match(judgeConfig, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (length(judgeConfig) + length(regexp_replace(judgeConfig, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 8192) THEN 'config_long'
    END) IS NULL
),
merged AS (
    SELECT e.id, arg_max(title, made) FILTER (WHERE title IS NOT NULL) AS title,
           arg_max(content, made) FILTER (WHERE content IS NOT NULL) AS content,
           arg_max(tags, made) FILTER (WHERE tags IS NOT NULL) AS tags,
           arg_max(answer, made) FILTER (WHERE answer IS NOT NULL) AS answer,
           arg_max(judgeCase, made) FILTER (WHERE judgeCase IS NOT NULL) AS judgeCase,
           arg_max(judgeConfig, made) FILTER (WHERE judgeConfig IS NOT NULL) AS judgeConfig,
           max(e.editTime) AS updateTime
    FROM edits e
    JOIN (SELECT id, userId, isDelete, born FROM catalogue) c ON c.id = e.id
    LEFT JOIN (SELECT id, made AS ending FROM ended) d ON d.id = e.id
    WHERE c.isDelete = 0 AND e.made > c.born AND (d.ending IS NULL OR e.made < d.ending) AND (e.actorId = c.userId OR e.actorId IN (FROM admins))
    GROUP BY e.id
)
SELECT c.id, c.isNew, CAST(CASE WHEN d.id IS NULL THEN c.isDelete ELSE 1 END AS INTEGER) AS isDelete, c.userId,
       coalesce(m.title, c.title) AS title, coalesce(m.content, c.content) AS content, coalesce(m.tags, c.tags) AS tags, coalesce(m.answer, c.answer) AS answer, coalesce(m.judgeCase, c.judgeCase) AS judgeCase, coalesce(m.judgeConfig, c.judgeConfig) AS judgeConfig, coalesce(m.updateTime, c.updateTime) AS updateTime
FROM catalogue c LEFT JOIN merged m ON m.id = c.id LEFT JOIN ended d ON d.id = c.id
