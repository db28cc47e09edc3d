-- Per language: live submissions with a reply, mean and worst seconds to the first reply, and late ones.
-- Written for DuckDB over the raw tables.
WITH first_reply AS (SELECT submissionId, min(replyTime) AS firstReply FROM judge_execution GROUP BY submissionId),
j AS (
    SELECT s.language, (epoch_us(f.firstReply) - epoch_us(s.createTime)) / 1e6 AS latency
    FROM question_submit s JOIN first_reply f ON f.submissionId = s.id
    WHERE s.isDelete = 0
)
SELECT language, count(*) AS replied, avg(latency) AS avgLatency, max(latency) AS maxLatency,
       count(*) FILTER (WHERE latency > 5) AS late
FROM j GROUP BY language
