-- One row per text tag occurrence of each question, with its 0-based position.
-- Written for DuckDB over the raw tables.
WITH qtags AS (
    SELECT q.id AS questionId, CAST(t.i - 1 AS INTEGER) AS pos, json_extract_string(t.e, '$') AS tag
    FROM question q,
         unnest(CASE WHEN json_valid(q.tags) AND json_type(q.tags) = 'ARRAY'
                     THEN json_extract(q.tags, '$[*]') END) WITH ORDINALITY AS t(e, i)
    WHERE json_type(t.e) = 'VARCHAR'
)
SELECT questionId, pos, tag FROM qtags
