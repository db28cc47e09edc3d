-- Questions with tags, case count and limits decoded, and the columns that fail to decode.
-- Written for DuckDB over the raw tables.
SELECT id,
       (CASE WHEN coalesce(CASE WHEN json_valid(tags) THEN CASE WHEN json_type(tags) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(tags, '$[*]'), lambda e: json_type(e) = 'VARCHAR')), true) ELSE false END END, false) THEN list_transform(json_extract(tags, '$[*]'), lambda e: json_extract_string(e, '$')) END) AS tags,
       CASE WHEN coalesce(CASE WHEN json_valid(judgeCase) THEN CASE WHEN json_type(judgeCase) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(judgeCase, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true) ELSE false END END, false) THEN CAST(json_array_length(judgeCase) AS INTEGER) END AS caseCount,
       (CASE WHEN json_valid(judgeConfig) THEN CASE WHEN json_type(judgeConfig) = 'OBJECT' AND json_type(judgeConfig, '$.timeLimit') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(judgeConfig, '$.timeLimit') AS BIGINT) END END) AS timeLimit,
       (CASE WHEN json_valid(judgeConfig) THEN CASE WHEN json_type(judgeConfig) = 'OBJECT' AND json_type(judgeConfig, '$.memoryLimit') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(judgeConfig, '$.memoryLimit') AS BIGINT) END END) AS memoryLimit,
       (CASE WHEN json_valid(judgeConfig) THEN CASE WHEN json_type(judgeConfig) = 'OBJECT' AND json_type(judgeConfig, '$.stackLimit') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(judgeConfig, '$.stackLimit') AS BIGINT) END END) AS stackLimit,
       list_filter([
           CASE WHEN tags IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(tags) THEN CASE WHEN json_type(tags) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(tags, '$[*]'), lambda e: json_type(e) = 'VARCHAR')), true) ELSE false END END, false) THEN 'tags' END,
           CASE WHEN judgeCase IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(judgeCase) THEN CASE WHEN json_type(judgeCase) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(judgeCase, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true) ELSE false END END, false) THEN 'judgeCase' END,
           CASE WHEN judgeConfig IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(judgeConfig) THEN json_type(judgeConfig) = 'OBJECT' END, false) THEN 'judgeConfig' END
       ], lambda s: s IS NOT NULL) AS badJson
FROM question
