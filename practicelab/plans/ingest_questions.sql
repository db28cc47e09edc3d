-- New-question requests: accepted, or the first broken rule with code 40000.
-- Written for DuckDB over the raw tables.
WITH r AS (
    SELECT draftId, CASE WHEN (tags IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(tags) THEN CASE WHEN json_type(tags) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(tags, '$[*]'), lambda e: json_type(e) = 'VARCHAR')), true) ELSE false END END, false)) OR (judgeCase IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(judgeCase) THEN CASE WHEN json_type(judgeCase) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(judgeCase, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true) ELSE false END END, false)) OR (judgeConfig IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(judgeConfig) THEN json_type(judgeConfig) = 'OBJECT' END, false)) THEN 'bad_json'
         WHEN (title IS NULL OR regexp_full_match(title, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) OR (content IS NULL OR regexp_full_match(content, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) OR (tags IS NULL OR regexp_full_match(tags, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'required'
         WHEN (NOT (title IS NULL OR regexp_full_match(title, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (length(title) + length(regexp_replace(title, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 80) THEN 'title_long'
         WHEN (NOT (content IS NULL OR regexp_full_match(content, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (length(content) + length(regexp_replace(content, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 8192) THEN 'content_long'
         WHEN (NOT (answer IS NULL OR regexp_full_match(answer, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (length(answer) + length(regexp_replace(answer, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 8192) THEN 'answer_long'
         WHEN (NOT (judgeCase IS NULL OR regexp_full_match(judgeCase, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (length(judgeCase) + length(regexp_replace(judgeCase, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 8192) THEN 'cases_long'
         WHEN (NOT (judgeConfig IS NULL OR regexp_full_match(judgeConfig, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (length(judgeConfig) + length(regexp_replace(judgeConfig, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 8192) THEN 'config_long'
    END AS rule
    FROM question_draft
)
SELECT draftId, rule IS NULL AS accepted, rule, CASE WHEN rule IS NOT NULL THEN 40000 END AS code FROM r
