-- Every non-blank JSON value that fails the shape its jobs expect.
-- Written for DuckDB over the raw tables.
SELECT 'question' AS tableName, 'tags' AS columnName, id AS rowId FROM question WHERE NOT (tags IS NULL OR regexp_full_match(tags, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND NOT coalesce(CASE WHEN json_valid(tags) THEN CASE WHEN json_type(tags) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(tags, '$[*]'), lambda e: json_type(e) = 'VARCHAR')), true) ELSE false END END, false)
UNION
SELECT 'question' AS tableName, 'judgeCase' AS columnName, id AS rowId FROM question WHERE NOT (judgeCase IS NULL OR regexp_full_match(judgeCase, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND NOT coalesce(CASE WHEN json_valid(judgeCase) THEN CASE WHEN json_type(judgeCase) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(judgeCase, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true) ELSE false END END, false)
UNION
SELECT 'question' AS tableName, 'judgeConfig' AS columnName, id AS rowId FROM question WHERE NOT (judgeConfig IS NULL OR regexp_full_match(judgeConfig, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND NOT coalesce(CASE WHEN json_valid(judgeConfig) THEN json_type(judgeConfig) = 'OBJECT' END, false)
UNION
SELECT 'question_submit' AS tableName, 'judgeInfo' AS columnName, id AS rowId FROM question_submit WHERE NOT (judgeInfo IS NULL OR regexp_full_match(judgeInfo, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND NOT coalesce(CASE WHEN json_valid(judgeInfo) THEN json_type(judgeInfo) = 'OBJECT' END, false)
UNION
SELECT 'question_recommendations' AS tableName, 'recommendations' AS columnName, userId AS rowId FROM question_recommendations WHERE NOT (recommendations IS NULL OR regexp_full_match(recommendations, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND NOT coalesce(CASE WHEN json_valid(recommendations) THEN CASE WHEN json_type(recommendations) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(recommendations, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true) ELSE false END END, false)
UNION
SELECT 'question_edit' AS tableName, 'tags' AS columnName, seq AS rowId FROM question_edit WHERE NOT (tags IS NULL OR regexp_full_match(tags, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND NOT coalesce(CASE WHEN json_valid(tags) THEN CASE WHEN json_type(tags) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(tags, '$[*]'), lambda e: json_type(e) = 'VARCHAR')), true) ELSE false END END, false)
UNION
SELECT 'question_edit' AS tableName, 'judgeCase' AS columnName, seq AS rowId FROM question_edit WHERE NOT (judgeCase IS NULL OR regexp_full_match(judgeCase, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND NOT coalesce(CASE WHEN json_valid(judgeCase) THEN CASE WHEN json_type(judgeCase) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(judgeCase, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true) ELSE false END END, false)
UNION
SELECT 'question_edit' AS tableName, 'judgeConfig' AS columnName, seq AS rowId FROM question_edit WHERE NOT (judgeConfig IS NULL OR regexp_full_match(judgeConfig, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND NOT coalesce(CASE WHEN json_valid(judgeConfig) THEN json_type(judgeConfig) = 'OBJECT' END, false)
UNION
SELECT 'question_draft' AS tableName, 'tags' AS columnName, draftId AS rowId FROM question_draft WHERE NOT (tags IS NULL OR regexp_full_match(tags, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND NOT coalesce(CASE WHEN json_valid(tags) THEN CASE WHEN json_type(tags) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(tags, '$[*]'), lambda e: json_type(e) = 'VARCHAR')), true) ELSE false END END, false)
UNION
SELECT 'question_draft' AS tableName, 'judgeCase' AS columnName, draftId AS rowId FROM question_draft WHERE NOT (judgeCase IS NULL OR regexp_full_match(judgeCase, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND NOT coalesce(CASE WHEN json_valid(judgeCase) THEN CASE WHEN json_type(judgeCase) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(judgeCase, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true) ELSE false END END, false)
UNION
SELECT 'question_draft' AS tableName, 'judgeConfig' AS columnName, draftId AS rowId FROM question_draft WHERE NOT (judgeConfig IS NULL OR regexp_full_match(judgeConfig, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND NOT coalesce(CASE WHEN json_valid(judgeConfig) THEN json_type(judgeConfig) = 'OBJECT' END, false)
