-- Per sign-up week and week since joining: users observed for all of that week, and those who submitted in it.
-- Written for DuckDB over the raw tables.
WITH live AS (SELECT userId, epoch_us(createTime) AS made FROM question_submit WHERE isDelete = 0),
weeks AS (
    SELECT u.id, CAST(date_trunc('week', u.createTime AT TIME ZONE 'UTC') AS DATE) AS cohort, CAST(k.k AS INTEGER) AS week,
           epoch_us(u.createTime) + k.k * 604800000000 AS start
    FROM (SELECT id, CAST(createTime AS TIMESTAMPTZ) AS createTime FROM oj_user) u, range(0, 2000) k(k)
    WHERE epoch_us(u.createTime) + (k.k + 1) * 604800000000 <= (SELECT max(made) FROM live)
)
SELECT cohort, week, count(*) AS users, count(*) FILTER (WHERE busy) AS active, count(*) FILTER (WHERE busy) / count(*) AS retention
FROM (SELECT w.*, EXISTS (SELECT 1 FROM live l WHERE l.userId = w.id AND l.made >= w.start AND l.made < w.start + 604800000000) AS busy FROM weeks w)
GROUP BY cohort, week
