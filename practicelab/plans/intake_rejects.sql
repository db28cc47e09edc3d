-- Rejected intake deliveries, once per id, with the first broken rule and its code.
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
)
SELECT id, rule, CASE WHEN rule = 'no_live_question' THEN 40400 ELSE 40000 END AS code FROM decided WHERE rule IS NOT NULL
