-- Accepted intake submissions with no reply within five seconds of submission.
-- Written for DuckDB over the raw tables.
WITH claimed AS (
    SELECT * FROM submit_intake QUALIFY row_number() OVER (PARTITION BY id ORDER BY deliveryTime) = 1
),
decided AS (
    SELECT c.*,
           CASE WHEN c.questionId IS NULL OR c.questionId <= 0 THEN 'bad_question_id'
                WHEN c.language IS NULL OR c.language NOT IN ('java', 'cpp', 'go') THEN 'bad_language'
                WHEN q.id IS NULL THEN 'no_live_question' END AS rule
    FROM claimed c LEFT JOIN (SELECT id FROM question WHERE isDelete = 0) q ON q.id = c.questionId
),
first_reply AS (SELECT submissionId, min(replyTime) AS firstReply FROM judge_execution GROUP BY submissionId)
SELECT d.id, d.createTime, f.firstReply
FROM decided d LEFT JOIN first_reply f ON f.submissionId = d.id
WHERE d.rule IS NULL AND (f.firstReply IS NULL OR f.firstReply > d.createTime + INTERVAL 5 SECOND)
