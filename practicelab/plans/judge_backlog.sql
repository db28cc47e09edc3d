-- Per hour of submission: live submissions still waiting or running, and those with no recorded reply.
-- Written for DuckDB over the raw tables.
WITH replied AS (SELECT DISTINCT submissionId FROM judge_execution)
SELECT date_trunc('hour', s.createTime) AS hour,
       count(*) FILTER (WHERE s.status = 0) AS waiting,
       count(*) FILTER (WHERE s.status = 1) AS running,
       count(*) FILTER (WHERE r.submissionId IS NULL) AS unreplied
FROM question_submit s LEFT JOIN replied r ON r.submissionId = s.id
WHERE s.isDelete = 0 AND s.status IN (0, 1)
GROUP BY 1
