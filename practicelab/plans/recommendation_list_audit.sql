-- Per stored list: decode state and counts of null, live, deleted, unknown and repeated entries.
-- Written for DuckDB over the raw tables.
WITH r AS (
    SELECT userId, recommendations AS rec,
           CASE WHEN recommendations IS NULL THEN 'missing'
                WHEN (recommendations IS NULL OR regexp_full_match(recommendations, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'blank'
                WHEN NOT coalesce(CASE WHEN json_valid(recommendations) THEN CASE WHEN json_type(recommendations) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(recommendations, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true) ELSE false END END, false) THEN 'malformed'
                ELSE 'ok' END AS state
    FROM question_recommendations
),
e AS (
    SELECT r.userId, t.i AS pos, json_type(t.e, '$.questionId') AS k,
           CASE WHEN json_type(t.e, '$.questionId') = 'VARCHAR' THEN json_extract_string(t.e, '$.questionId')
                WHEN json_type(t.e, '$.questionId') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
                THEN CAST(json_extract(t.e, '$.questionId') AS VARCHAR) END AS idText
    FROM r, unnest(CASE WHEN r.state = 'ok' THEN json_extract(r.rec, '$[*]') END) WITH ORDINALITY AS t(e, i)
),
ids AS (
    SELECT *, CASE WHEN k = 'VARCHAR' THEN TRY_CAST(idText AS BIGINT) WHEN k IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(idText AS BIGINT) END AS qid
    FROM e
),
firsts AS (
    SELECT ids.*, min(pos) OVER (PARTITION BY userId, coalesce(CAST(qid AS VARCHAR), idText)) AS firstPos FROM ids
),
agg AS (
    SELECT f.userId, count(*) AS entries, count(*) FILTER (WHERE f.idText IS NULL) AS nullIds,
           count(*) FILTER (WHERE q.isDelete = 0) AS live, count(*) FILTER (WHERE q.isDelete = 1) AS deleted,
           count(*) FILTER (WHERE f.idText IS NOT NULL AND q.id IS NULL) AS unknown,
           count(*) FILTER (WHERE f.idText IS NOT NULL AND f.pos > f.firstPos) AS repeats
    FROM firsts f LEFT JOIN question q ON q.id = f.qid GROUP BY f.userId
)
SELECT r.userId, r.state,
       CASE WHEN r.state = 'ok' THEN CAST(coalesce(a.entries, 0) AS INTEGER) END AS entries, CASE WHEN r.state = 'ok' THEN CAST(coalesce(a.nullIds, 0) AS INTEGER) END AS nullIds, CASE WHEN r.state = 'ok' THEN CAST(coalesce(a.live, 0) AS INTEGER) END AS live, CASE WHEN r.state = 'ok' THEN CAST(coalesce(a.deleted, 0) AS INTEGER) END AS deleted, CASE WHEN r.state = 'ok' THEN CAST(coalesce(a.unknown, 0) AS INTEGER) END AS unknown, CASE WHEN r.state = 'ok' THEN CAST(coalesce(a.repeats, 0) AS INTEGER) END AS repeats
FROM r LEFT JOIN agg a ON a.userId = r.userId
