SELECT DISTINCT review_id, draft_id, report_id, reviewer, decision,
    (epoch_us(decided_at) - epoch_us(generated_at)) // 1000000 AS wait_seconds
FROM review_decisions JOIN draft_sections USING (draft_id)
WHERE decision IN ('approve', 'reject') AND decided_at BETWEEN generated_at AND generated_at + INTERVAL 168 HOUR
