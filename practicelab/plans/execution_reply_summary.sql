-- Per replied submission id: rows, distinct replies, reply span, conflicts and known ids.
-- Written for DuckDB over the raw tables.
WITH d AS (SELECT submissionId, count(*) AS n FROM (SELECT DISTINCT * FROM judge_execution) GROUP BY submissionId),
r AS (
    SELECT submissionId, count(*) AS rowsSeen, min(replyTime) AS firstReply, max(replyTime) AS lastReply
    FROM judge_execution GROUP BY submissionId
),
k AS (SELECT id FROM question_submit UNION SELECT id FROM submit_intake)
SELECT r.submissionId, r.rowsSeen, d.n AS distinctReplies, r.firstReply, r.lastReply, d.n > 1 AS conflicting,
       r.submissionId IN (SELECT id FROM k) AS known
FROM r JOIN d USING (submissionId)
