-- Accounts held by two or more live users, holders' ids ascending.
-- Written for DuckDB over the raw tables.
SELECT userAccount, count(*) AS holders, list_sort(list(id)) AS ids
FROM oj_user WHERE isDelete = 0 GROUP BY userAccount HAVING count(*) >= 2
