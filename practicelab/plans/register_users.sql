-- Registration requests in request order: admin requests pass; others need a free, long enough account.
-- Written for DuckDB over the raw tables.
WITH s AS (
    SELECT *, NOT (userAccount IS NULL OR regexp_full_match(userAccount, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND NOT (userPassword IS NULL OR regexp_full_match(userPassword, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AND (length(userAccount) + length(regexp_replace(userAccount, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) >= 4 AS passes
    FROM user_signup
),
held AS (SELECT DISTINCT userAccount FROM oj_user WHERE isDelete = 0),
e AS (
    SELECT s.*, h.userAccount IS NOT NULL AS isHeld,
           coalesce(sum(CASE WHEN viaAdmin OR passes THEN 1 ELSE 0 END) OVER (
               PARTITION BY s.userAccount ORDER BY requestTime, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
    FROM s LEFT JOIN held h ON h.userAccount = s.userAccount
),
r AS (
    SELECT id,
           CASE WHEN viaAdmin THEN NULL
                WHEN (userAccount IS NULL OR regexp_full_match(userAccount, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) OR (userPassword IS NULL OR regexp_full_match(userPassword, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) THEN 'blank'
                WHEN (length(userAccount) + length(regexp_replace(userAccount, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) < 4 THEN 'short'
                WHEN isHeld OR earlier > 0 THEN 'taken' END AS rule
    FROM e
)
SELECT id, rule IS NULL AS accepted, rule, CASE WHEN rule IS NOT NULL THEN 40000 END AS code FROM r
